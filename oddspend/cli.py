"""Find unusual card payments. Run a command with ``python -m oddspend`` or under ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from oddspend.functions.text import english_stop_words
from oddspend.functions.times import utc_now
from oddspend.operators import synthesis
from oddspend.operators.detectors.scores import DetectorSettings
from oddspend.operators.embedding import Encoder, HashingEncoder, ModelEncoder
from oddspend.operators.sampling import sample_rows
from oddspend.operators.validation import DEFAULT_RULES
from oddspend.plans.batch_scoring import BatchScorer
from oddspend.plans.comparison import compare_detectors, write_comparison
from oddspend.plans.detection import STAGES, DetectionJob, JobSettings
from oddspend.plans.reports import write_validation_report
from oddspend.queries.catalog import discover_queries
from oddspend.session import build_session
from oddspend.sources.csv_tables import export_with_sample, read_transactions
from oddspend.sources.rules import load_rules
from oddspend.sources.sentence_models import OnnxModel, SentenceTransformerModel
from oddspend.sources.table import Table
from oddspend.sources.vector_index import INDEX_TYPES, IndexSettings, VectorIndex


def generate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a year of invented, labelled transactions to try the detectors on."""
    customers = synthesis.generate_customers(spark, options.customers, options.seed)
    merchants = synthesis.generate_merchants(spark, options.merchants, options.seed)
    now = utc_now().replace(microsecond=0)
    year = (now - timedelta(days=365), now)
    rows = synthesis.synthesize_transactions(
        customers, merchants, options.rows, year, options.fraud, options.seed
    )
    if options.format == "csv":
        export_with_sample(rows, options.output, seed=options.seed)
    else:
        Table(spark, f"{options.output}/table").replace(rows)


def detect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score transactions against each other, report and alert. Stages run again only if their input changed."""
    settings = JobSettings(
        stop_words=english_stop_words(),
        encoder=_create_encoder(options),
        index=IndexSettings(options.index_type, cells=options.cells),
        detector=_create_detector_settings(options),
        approximate_fills=options.approximate_fills,
    )
    job = DetectionJob(spark, options.output, settings)
    transactions = (
        read_transactions(spark, options.input, options.format)
        if options.input
        else None
    )
    job.run(transactions, options.stages, options.rerun)
    if STAGES[-1] in options.stages:
        print(json.dumps(job.summary(), indent=2))


def score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score new transactions against the index that an earlier detect command saved."""
    batch = read_transactions(spark, options.input, options.format)
    if options.sample:
        batch = sample_rows(batch.distinct(), options.sample, options.seed).drop(
            "draw_no"
        )
    index_path = DetectionJob(spark, options.job).index_path
    scorer = BatchScorer(
        spark,
        index_path,
        english_stop_words(),
        _create_detector_settings(options),
        encoder=_create_encoder(options),
    )
    scorer.run(batch, options.output)


def compare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare five detectors on the embeddings and labels that an earlier detect command saved."""
    job = DetectionJob(spark, options.job)
    index = VectorIndex.load(spark, job.index_path)
    points = index.align(job.processed.vectors.read())
    rows = job.processed.rows.read()
    comparison = compare_detectors(points, rows, index, one_by_one=options.one_by_one)
    write_comparison(comparison, options.output)
    comparison.show(truncate=False)


def validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check transactions against a list of rules and write a report."""
    rules = load_rules(spark, options.rules) if options.rules else DEFAULT_RULES
    rows = read_transactions(spark, options.input, options.format, typed=False)
    report = write_validation_report(
        rows, options.row_id, rules, f"{options.output}/validation_report.json"
    )
    report.select("field", "rule_type", "failure_count").show(
        len(rules), truncate=False
    )


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables and write its result to a new folder."""
    discover_queries()[options.name](spark, options.data).write.parquet(options.output)


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("oddspend").setLevel(logging.INFO)
    options.command(build_session(options.master), options)


def _create_encoder(options: argparse.Namespace) -> Encoder:
    if options.onnx_model:
        return ModelEncoder(
            OnnxModel(options.onnx_model, options.device), options.batch_size
        )
    if options.sentence_model:
        return ModelEncoder(
            SentenceTransformerModel(options.sentence_model, options.device),
            options.batch_size,
        )
    return HashingEncoder()


def _create_detector_settings(options: argparse.Namespace) -> DetectorSettings:
    return DetectorSettings(
        **{name: getattr(options, name) for name in vars(DetectorSettings())}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="oddspend", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)
    parsers = {}
    for command in (generate, detect, score, compare, validate, query):
        parsers[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        parsers[command].set_defaults(command=command)

    def option(commands, *names, **details) -> None:
        for command in commands:
            parsers[command].add_argument(*names, **details)

    option(parsers, "--output", required=True, help="folder to write to")
    option(
        [detect], "--input", help="transactions, which only the preprocess stage needs"
    )
    option([score, validate], "--input", required=True, help="transactions")
    option(
        [generate, detect, score, validate],
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
    )
    option(
        [score, compare],
        "--job",
        required=True,
        help="output folder of an earlier detect command",
    )
    option([generate, score], "--seed", type=int, default=42)

    option([generate], "--rows", type=int, default=100_000)
    option([generate], "--customers", type=int, default=10_000)
    option([generate], "--merchants", type=int, default=1_000)
    option(
        [generate],
        "--fraud",
        type=float,
        default=0.01,
        help="share of the rows that are fraud",
    )

    option([detect], "--stages", nargs="+", choices=STAGES, default=STAGES)
    option(
        [detect],
        "--rerun",
        action="store_true",
        help="run the stages even if they are finished",
    )
    option(
        [detect],
        "--approximate-fills",
        action="store_true",
        help="fill gaps with approximate medians and modes",
    )
    option([detect], "--index-type", choices=INDEX_TYPES, default="flat")
    option(
        [detect],
        "--cells",
        type=int,
        help="cells of an ivf index; by default they grow with the table",
    )
    option(
        [score], "--sample", type=int, help="score only a random sample of this size"
    )
    option(
        [detect, score],
        "--onnx-model",
        help="folder with model.onnx and tokenizer.json",
    )
    option(
        [detect, score],
        "--sentence-model",
        help="name of a sentence-transformers model",
    )
    option([detect, score], "--device", choices=("cpu", "cuda"))
    option([detect, score], "--batch-size", type=int, default=ModelEncoder.batch_size)
    for name, default in vars(DetectorSettings()).items():
        kind = {"action": "store_true"} if default is False else {"type": type(default)}
        option(
            [detect, score],
            f"--{name.replace('_', '-')}",
            default=default,
            help="default: %(default)s",
            **kind,
        )

    option(
        [compare],
        "--one-by-one",
        action="store_true",
        help="run the detectors in turn, to compare their times",
    )
    option(
        [validate],
        "--row-id",
        required=True,
        help="column of unique values that orders and names the rows",
    )
    option(
        [validate],
        "--rules",
        help="JSON file of rules; by default the six standard ones",
    )
    option([query], "name", choices=discover_queries(), metavar="NAME")
    option([query], "--data", required=True, help="folder of Parquet tables")
    return parser
