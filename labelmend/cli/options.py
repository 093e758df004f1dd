"""Helpers for declaring subcommands, and the argument groups they share."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from labelmend.model.classifier import Classifier
from labelmend.model.settings import DEFAULT_SETTINGS, Settings
from labelmend.model.store import LATEST_ALIAS, ModelStore
from labelmend.roles import LISTING_ROLES, Roles
from labelmend.schemas import DEFAULT_PREDICTION_COLUMN_NAMES, AnswerColumns
from labelmend.sources.delimited import read_source
from labelmend.sources.prediction_files import DEFAULT_FILE_NAME_FILTER, NameRule

Options = argparse.Namespace
Handler = Callable[[SparkSession, Options], None]
Argument = tuple[str, dict[str, Any]]


@dataclass(frozen=True)
class Command:
    """A subcommand that takes its name and help text from its handler's name and docstring."""

    handler: Handler
    arguments: Sequence[Argument]

    def register(self, subparsers: Any) -> None:
        name = self.handler.__name__.replace("_", "-")
        summary = self.handler.__doc__
        parser = subparsers.add_parser(name, help=summary, description=summary)
        for flag, kwargs in self.arguments:
            parser.add_argument(flag, **kwargs)
        parser.set_defaults(run=self.handler)


def command(*arguments: Argument) -> Callable[[Handler], Command]:
    return lambda handler: Command(handler, arguments)


def argument(flag: str, description: str, **kwargs: Any) -> Argument:
    default_suffix = " (default: %(default)s)" if kwargs.get("default") else ""
    return flag, {"help": description + default_suffix, **kwargs}


def switch(flag: str, description: str) -> Argument:
    return argument(flag, description, action="store_true")


def comma_list(text: str) -> tuple[str, ...]:
    return tuple(text.split(",")) if text else ()


OUTPUT_ARG = argument("output", "folder for the job's outputs")
IGNORE_CASE_ARG = switch(
    "--ignore-case", "a difference in case alone is no discrepancy"
)

ROLE_ARGS = (
    argument(
        "--key-fields", "key columns", type=comma_list, default=LISTING_ROLES.key_fields
    ),
    argument(
        "--text-fields",
        "text columns",
        type=comma_list,
        default=LISTING_ROLES.text_fields,
    ),
    argument("--label", "column to fill in and audit", default=LISTING_ROLES.label),
    argument(
        "--flag", "column with 1 for wrong labels, or ''", default=LISTING_ROLES.flag
    ),
    argument("--segment", "column that groups the rows", default=LISTING_ROLES.segment),
    argument(
        "--order", "unique integer column, made if absent", default=LISTING_ROLES.order
    ),
    switch(
        "--skip-null-text-fields", "build the text from the fields that are present"
    ),
)
SOURCE_ARGS = (
    argument("source", "table: *.parquet, or plain or gzip CSV with a header"),
    argument("--separator", "field separator of a CSV source", default=";"),
    argument(
        "--schema", "column types of a CSV source as DDL; without it all are strings"
    ),
    switch("--infer-types", "guess those types instead, at the cost of one more pass"),
    *ROLE_ARGS,
)
STORE_ARGS = (
    argument("models", "folder of the model store"),
    argument("--model-name", "which model of the store", default="category"),
)
MODEL_ARGS = (
    *STORE_ARGS,
    argument("--version", "which version of the model", default=LATEST_ALIAS),
)
UNTUNED_SETTINGS_ARGS = (
    argument("--hidden-units", "width of the hidden layer", type=int),
    argument("--learning-rate", "Adam's step size", type=float),
    argument("--seed", "seed of the starting weights and the shuffling", type=int),
    argument("--least-label-rows", "learn rarer labels as Unknown", type=int),
    argument("--parallel-shards", "shards that train side by side", type=int),
    argument(
        "--small-shard-rows", "use fewer shards if they stay within this size", type=int
    ),
    argument(
        "--large-shard-rows", "use more shards to stay within this size", type=int
    ),
)
SETTINGS_ARGS = (
    argument("--batch-size", "rows per mini-batch", type=int),
    argument("--epochs", "passes over the fit rows", type=int),
    argument("--dropout", "share of hidden units dropped in training", type=float),
    *UNTUNED_SETTINGS_ARGS,
)
KEY_COLUMN_ARG = argument(
    "--key-column",
    "name of the key in the files",
    default=DEFAULT_PREDICTION_COLUMN_NAMES.key,
)
ANSWER_COLUMN_ARGS = (
    KEY_COLUMN_ARG,
    argument(
        "--prediction-column",
        "name of the prediction there",
        default=DEFAULT_PREDICTION_COLUMN_NAMES.prediction,
    ),
)
NAME_RULE_ARGS = (
    argument(
        "--prefix",
        "start of prediction file names",
        default=DEFAULT_FILE_NAME_FILTER.prefix,
    ),
    argument(
        "--least-length",
        "shortest name",
        type=int,
        default=DEFAULT_FILE_NAME_FILTER.least_length,
    ),
)


def roles_from_options(options: Options) -> Roles:
    field_values = {field.name: getattr(options, field.name) for field in fields(Roles)}
    return Roles(**field_values | {"flag": options.flag or None})


def read_source_from_options(
    spark: SparkSession, options: Options, ordered: bool = True
) -> DataFrame:
    return read_source(
        spark,
        options.source,
        roles_from_options(options),
        ordered=ordered,
        schema=options.schema,
        separator=options.separator,
        infer_types=options.infer_types,
    )


def store_from_options(spark: SparkSession, options: Options) -> ModelStore:
    return ModelStore(spark, options.models, options.model_name)


def load_model_from_options(spark: SparkSession, options: Options) -> Classifier:
    return store_from_options(spark, options).load(options.version)


def settings_from_options(
    options: Options, defaults: Settings = DEFAULT_SETTINGS
) -> Settings:
    overrides = {
        field.name: getattr(options, field.name, None) for field in fields(Settings)
    }
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def name_rule_from_options(options: Options) -> NameRule:
    return NameRule(options.prefix, options.least_length)


def answer_columns_from_options(options: Options) -> AnswerColumns:
    return AnswerColumns(options.key_column, options.prediction_column)
