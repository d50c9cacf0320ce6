"""Clean loans, train credit models and score loan requests on Apache Spark."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import SparkSession

from lendmill.models.inputs import ModelInputs
from lendmill.models.scorecard import Scorecard, get_latest_scorecard
from lendmill.models.training import CreditModel
from lendmill.operators.messages import encode_requests
from lendmill.plans.catalog import discover_jobs
from lendmill.plans.loading import load_loan_batch
from lendmill.schema import SAVED_MODELS
from lendmill.session import build_session
from lendmill.sources.stores import (
    REPORT_VIEW,
    DatabaseStore,
    FolderStore,
    LoanStore,
    refresh_view_statement,
)
from lendmill.sources.topics import FolderTopic, KafkaTopic
from lendmill.streaming.requests import RUN_INTERVAL
from lendmill.streaming.service import start_service

# Read credentials from environment variables to keep them out of process listings.
CREDENTIAL_VARIABLES = {"user": "LENDMILL_DB_USER", "password": "LENDMILL_DB_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lendmill").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _list_jobs(_arguments: Namespace) -> None:
    """Name every job and say what it does."""
    for name, job in discover_jobs().items():
        print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: Namespace) -> None:
    """Run one job over a folder of input tables."""
    job = discover_jobs()[arguments.job]
    job_params = inspect.signature(job).parameters
    if arguments.output and "output_dir" not in job_params:
        raise SystemExit(
            f"{arguments.job} writes no tables of its own; use --result to save what it returns"
        )
    cli_options = {"output_dir": arguments.output, "run_at": arguments.run_at}
    job_kwargs = {
        name: value for name, value in cli_options.items() if name in job_params
    }
    result_df = job(build_session(), arguments.data, **job_kwargs)
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show(arguments.rows, truncate=60)


def _load_records(arguments: Namespace) -> None:
    """Check delivered records and add the acceptable ones to the loan table."""
    spark = build_session()
    outcomes_df = load_loan_batch(
        spark.read.parquet(arguments.records),
        _create_store(spark, arguments),
        arguments.output,
    )
    outcomes_df.groupBy("outcome").count().show()


def _publish(arguments: Namespace) -> None:
    """Publish a scoring request for each stored loan."""
    loans_df = _create_store(build_session(), arguments).loans()
    _create_topic(arguments).publish(encode_requests(loans_df.filter(arguments.where)))


def _serve(arguments: Namespace) -> None:
    """Score new requests, log the decisions and refresh the report, run after run."""
    spark = build_session()
    messages_df = _create_topic(arguments).stream(spark)
    store = _create_store(spark, arguments)
    trigger_interval = None if arguments.once else arguments.every
    start_service(
        messages_df,
        store,
        lambda: _scorecard(spark, arguments),
        arguments.progress,
        trigger_interval,
    ).awaitTermination()


def _create_store(spark: SparkSession, arguments: Namespace) -> LoanStore:
    if arguments.store:
        return FolderStore.open(spark, arguments.store)
    credentials = {
        key: os.environ[env_var]
        for key, env_var in CREDENTIAL_VARIABLES.items()
        if env_var in os.environ
    }
    properties = {"driver": arguments.jdbc_class, **credentials}
    return DatabaseStore(
        spark, arguments.jdbc, properties, [refresh_view_statement(arguments.view)]
    )


def _create_topic(arguments: Namespace) -> FolderTopic | KafkaTopic:
    if arguments.topic_folder:
        return FolderTopic(arguments.topic_folder)
    return KafkaTopic(
        arguments.kafka,
        arguments.topic,
        arguments.group,
        arguments.start,
        dict(arguments.kafka_option),
    )


def _scorecard(spark: SparkSession, arguments: Namespace) -> Scorecard:
    if arguments.registry:
        return get_latest_scorecard(
            spark.read.schema(SAVED_MODELS).parquet(arguments.registry)
        )
    if arguments.terms is not None:
        inputs = ModelInputs.of_terms(arguments.terms)
        return CreditModel(
            LogisticRegressionModel.load(arguments.model), inputs
        ).scorecard()
    return CreditModel.load(spark, arguments.model).scorecard()


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_start_position(text: str) -> str | datetime:
    return text if text in ("earliest", "latest") else _parse_timestamp(text)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lendmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs)

    run = add_command("run", _run_job)
    run.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="JOB",
        help="one of the names that 'list' shows",
    )
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--output", help="folder for the tables and models that the job writes"
    )
    run.add_argument(
        "--result",
        help="save the returned rows here as Parquet instead of showing them",
    )
    run.add_argument("--rows", type=int, default=20, help="how many rows to show")
    run.add_argument(
        "--run-at",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="ISO time of logged predictions",
    )

    load = add_command("load", _load_records, _store_options())
    load.add_argument(
        "--records", required=True, help="Parquet table of the delivered records"
    )
    load.add_argument(
        "--output",
        required=True,
        help="folder for the inserted and the rejected records",
    )

    publish = add_command("publish", _publish, _store_options(), _topic_options())
    publish.add_argument(
        "--where", default="true", help="SQL condition that chooses the loans"
    )

    serve = add_command(
        "serve", _serve, _store_options(), _topic_options(), _model_options()
    )
    serve.add_argument(
        "--progress",
        required=True,
        help="shared folder that remembers what has been read",
    )
    serve.add_argument(
        "--every", default=RUN_INTERVAL, help="time between runs (default: %(default)s)"
    )
    serve.add_argument(
        "--once", action="store_true", help="stop when no request is waiting"
    )
    return parser


def _store_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--jdbc",
        metavar="URL",
        help="database of the loan table and the prediction log",
    )
    source_group.add_argument(
        "--store", help="folder that holds them as Parquet instead"
    )
    parser.add_argument(
        "--jdbc-class",
        default="org.postgresql.Driver",
        help="class that connects to the database",
    )
    parser.add_argument(
        "--view",
        default=REPORT_VIEW,
        help="the database's materialized view for reporting",
    )
    return parser


def _topic_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers of the request topic"
    )
    source_group.add_argument(
        "--topic-folder", help="folder that stands in for the topic"
    )
    parser.add_argument(
        "--topic",
        default=KafkaTopic.name,
        help="name of the Kafka topic (default: %(default)s)",
    )
    parser.add_argument("--group", help="Kafka consumer group under which to read")
    parser.add_argument(
        "--start",
        type=_parse_start_position,
        default=KafkaTopic.start,
        help="where a first run begins in Kafka: latest (the default), earliest or an ISO time",
    )
    parser.add_argument(
        "--kafka-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="passed on to Spark",
    )
    return parser


def _model_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--registry", help="table of saved models, of which the newest is used"
    )
    source_group.add_argument("--model", help="folder of a saved logistic regression")
    parser.add_argument(
        "--terms",
        nargs="*",
        help="if --model is a bare MLlib model: its terms, in slot order",
    )
    return parser
