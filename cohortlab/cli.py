"""Command-line entry points: ``python -m cohortlab <command> --source DIR [--out PATH]``.

Commands
--------
features         build the feature table with its stage tables under ``--out``
export-features  write the feature table as CSV to ``--out``; print rows and AKI rate
wide-extract     build the wide per-stay extract under ``--out``
clean-wide       clean and label the wide extract; ``--out``/labelled.csv can be trained on
train            prepare, select, fit the three classifiers, save the forest under ``--out``
score            score the rows of a CSV by the saved forest ``--model``; write them as CSV to ``--out``
evaluate         retrain, score the holdout, write reports under ``--out``, print the summary
ingest           clean chartevents and labevents into ``--out`` (clean + quarantine tables)

With ``--target COLUMN``, ``train`` and ``evaluate`` take a headed CSV as ``--source``.
"""

from __future__ import annotations

import argparse
import sys

from cohortlab.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortlab", description=__doc__.split("\n")[0])
    parser.add_argument("command", choices=[
        "features", "export-features", "wide-extract", "clean-wide", "train", "score", "evaluate", "ingest"])
    parser.add_argument("--source", required=True, help="folder holding the source tables (Parquet), or a CSV to score or to train on with --target")
    parser.add_argument("--target", help="column of 0 and 1 in the CSV to train on")
    parser.add_argument("--model", help="folder of a forest that train saved")
    parser.add_argument("--out", required=True, help="output folder or file path")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8] (default: from spark-submit)")
    args = parser.parse_args(argv)
    if args.command == "score" and not args.model:
        parser.error("score needs --model")

    from pyspark.sql import SparkSession

    joined = SparkSession.getActiveSession()
    spark = build_session("cohortlab-" + args.command, master=args.master)
    if args.command == "features":
        from cohortlab.plans.cohort import final_feature_table

        print(f"feature rows: {final_feature_table(spark, args.source, args.out).count()}")
    elif args.command == "export-features":
        from cohortlab.plans.export import export_feature_matrix

        row = export_feature_matrix(spark, args.source, args.out).first()
        share = "none" if row.aki_positive_rate is None else f"{row.aki_positive_rate:.4f}"
        print(f"feature csv: {args.out}\nrows: {row.n_rows}\nshare with aki: {share}")
    elif args.command == "wide-extract":
        from cohortlab.plans.wide_extract import build_wide_extract

        print(f"stays in the extract: {build_wide_extract(spark, args.source, args.out).count()}")
    elif args.command == "clean-wide":
        from cohortlab.plans.notebook import clean_and_label_wide

        clean_and_label_wide(spark, args.source, args.out.rstrip("/")).groupBy("AKI_diagnosis").count().show()
    elif args.command in ("train", "evaluate"):
        from cohortlab.plans import training
        from cohortlab.plans.cohort import feature_table

        out = args.out.rstrip("/")
        if args.target:
            rows, columns = training.read_labelled_csv(spark, args.source, args.target), (training.CSV_ROW, training.TARGET)
        else:
            rows, columns = feature_table(spark, args.source), (training.KEY, training.LABEL)
        if args.command == "train":
            trained = training.train_classifiers(rows, out, key=columns[0], label=columns[1])
            print("features kept:", *trained.selected, sep="\n  ")
            print(f"forest folder: {trained.forest_path}")
        else:
            training.evaluate_classifiers(rows, out, *columns).show(truncate=False)
    elif args.command == "score":
        from cohortlab.plans.scoring import score_csv_rows

        print(f"rows scored: {score_csv_rows(spark, args.source, args.model, args.out.rstrip('/')).count()}")
    elif args.command == "ingest":
        from cohortlab.plans.ingest import ingest_chartevents, ingest_labevents

        out = args.out.rstrip("/")
        print(f"clean chart rows: {ingest_chartevents(spark, args.source, out + '/chartevents').count()}")
        print(f"clean lab rows: {ingest_labevents(spark, args.source, out + '/labevents').count()}")
    if joined is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
