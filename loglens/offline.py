"""Command line for the offline jobs: ``python -m loglens.offline <job> --source S --output O``."""

import argparse

from pyspark.sql import SparkSession

from loglens.plans import choice, dashboard, detection, replay
from loglens.sources.store import compact_results


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="loglens.offline")
    ap.add_argument("job", choices=["label", "train-tree", "naive-bayes", "retrain", "choose-model", "record", "restore", "compact"])
    ap.add_argument("--source", help="input table: dump lines, or labelled requests for the training jobs and choose-model; access records for record; not for compact")
    ap.add_argument("--tree", help="node table of the supplied tree, for choose-model")
    ap.add_argument("--client", help="client records, for record")
    ap.add_argument("--output", required=True, help="folder to write to; the result store for restore and compact")
    a = ap.parse_args(argv)
    if not a.source and a.job != "compact":
        ap.error("--source is missing")
    for job, name in (("choose-model", "tree"), ("record", "client")):
        if a.job == job and not getattr(a, name):
            ap.error(f"--{name} is missing")
    spark = SparkSession.builder.appName(f"loglens-{a.job}").getOrCreate()
    output = a.output.rstrip("/")
    if a.job == "label":
        detection.run_label_training_data(spark, a.source, f"{output}/labelled", f"{output}/quarantine")
    elif a.job == "train-tree":
        detection.run_train_malicious_tree(spark, a.source, output).show(truncate=False)
    elif a.job == "naive-bayes":
        detection.run_naive_bayes_holdout(spark, a.source, output).show(truncate=False)
    elif a.job == "retrain":
        detection.run_retrain(spark, a.source, output).show(truncate=False)
    elif a.job == "choose-model":
        choice.run_choose_model(spark.read.parquet(a.source), spark.read.parquet(a.tree), output).show(30, truncate=False)
    elif a.job == "record":
        replay.write_logs(replay.write_recording(spark.read.parquet(a.source), spark.read.parquet(a.client), output), f"{output}/logs")
    elif a.job == "restore":
        print(dashboard.restore_results(spark.read.parquet(a.source), output), "results restored")
    else:
        compact_results(spark, output).show(truncate=False)


if __name__ == "__main__":
    main()
