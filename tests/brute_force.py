"""Brute-force reference implementations used to verify the library's results."""

from __future__ import annotations

import gzip
import re
import string
from collections.abc import Sequence
from datetime import UTC, datetime

import numpy as np
import pyarrow.parquet as pq

from labelmend.model.classifier import Classifier

REQUIRED_COLUMNS = ["shop", "item", "title", "note", "category", "segment", "flagged"]
COLUMNS = [*REQUIRED_COLUMNS, "tax_code", "price", "in_stock", "updated_at"]

_SEPARATORS_TO_SPACES = str.maketrans(
    dict.fromkeys(string.punctuation.replace("'", "") + "\t\n", " ")
)


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def join(row: dict, first_col: str, second_col: str) -> str | None:
    return (
        None
        if None in (row[first_col], row[second_col])
        else f"{row[first_col]}_{row[second_col]}"
    )


def text_of(row: dict) -> str | None:
    return join(row, "title", "note")


def key_of(row: dict) -> str | None:
    return join(row, "shop", "item")


def is_candidate(row: dict) -> bool:
    return row["flagged"] == 1 or row["category"] is None


def words(text: str | None) -> list[str]:
    return [
        word
        for word in (text or "").lower().translate(_SEPARATORS_TO_SPACES).split(" ")
        if word
    ]


def split(rows: Sequence[dict]) -> tuple[list[dict], list[dict], list[dict]]:
    """Split rows into fit, validation and test sets in ``row_id`` order."""
    sorted_rows = sorted(rows, key=lambda row: row["row_id"])
    training_size = len(sorted_rows) * 8 // 10
    fit_size = training_size * 9 // 10
    return (
        sorted_rows[:fit_size],
        sorted_rows[fit_size:training_size],
        sorted_rows[training_size:],
    )


def inputs(model: Classifier, texts: Sequence[str | None]) -> np.ndarray:
    word_to_index = {word: index for index, word in enumerate(model.words, start=1)}
    features = np.zeros((len(texts), model.width))
    for row, text in enumerate(texts):
        features[
            row, [word_to_index[word] for word in words(text) if word in word_to_index]
        ] = 1
    return features


def predict_probabilities(
    weights: Sequence[np.ndarray], features: np.ndarray
) -> np.ndarray:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    exp_logits = np.exp(
        np.maximum(features @ hidden_weights + hidden_bias, 0) @ output_weights
        + output_bias
    )
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def compute_mean_gradient(
    weights: Sequence[np.ndarray], features: np.ndarray, labels: np.ndarray
) -> list:
    activations = np.maximum(features @ weights[0] + weights[1], 0)
    output_grad = (
        predict_probabilities(weights, features) - np.eye(len(weights[3]))[labels]
    ) / len(labels)
    hidden_grad = output_grad @ weights[2].T * (activations > 0)
    return [
        features.T @ hidden_grad,
        hidden_grad.sum(axis=0),
        activations.T @ output_grad,
        output_grad.sum(axis=0),
    ]


def predictions(model: Classifier, texts: Sequence[str | None]) -> list[str]:
    class_indices = predict_probabilities(model.weights, inputs(model, texts)).argmax(
        axis=1
    )
    return [model.classes[index].upper() for index in class_indices]


def parse_csv_records(text: str, separator: str) -> list[list[str | None]]:
    """Parse CSV text one character at a time."""
    text = text.removeprefix("\ufeff") + "\n"
    records = []
    record = []
    value = ""
    field_start = 0
    in_quotes = False
    pos = 0
    while pos < len(text):
        char, char_pair = text[pos], text[pos : pos + 2]
        if in_quotes and char_pair == '""':
            value, pos = value + '"', pos + 1
        elif char == '"' and (in_quotes or pos == field_start):
            in_quotes = not in_quotes
        elif not in_quotes and char == separator:
            record = [*record, value or None]
            value = ""
            field_start = pos + 1
        elif not in_quotes and (char == "\n" or char_pair == "\r\n"):
            if record or pos > field_start:
                records.append([*record, value or None])
            pos += char_pair == "\r\n"
            record, value, field_start = [], "", pos + 1
        else:
            value += char
        pos += 1
    return records


def parse_export_file(file_name: str, body: bytes) -> tuple[str, list, list]:
    """Parse an export file and return its status, header and records."""
    try:
        text = (
            gzip.decompress(body or b"?") if file_name.endswith(".gz") else body
        ).decode()
    except (OSError, EOFError, UnicodeDecodeError):
        return "unreadable", [], []
    records = parse_csv_records(text, ";")
    if not records:
        return "empty", [], []
    if set(REQUIRED_COLUMNS) - set(records[0]):
        return "bad_header", [], []
    return "ok", records[0], records[1:]


def cast_value(value: str, type_name: str) -> object:
    """Cast a string to the given type, raising ValueError if its format is invalid."""
    pattern, parse = {
        "int": (r"-?\d{1,9}", int),
        "integer": (r"-?\d{1,18}", int),
        "double": (r"-?\d+(\.\d+)?", float),
        "boolean": ("(?i)true|false", lambda text: text.lower() == "true"),
        "timestamp": (r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d", _parse_timestamp),
    }[type_name]
    if not re.fullmatch(pattern, value, re.ASCII):
        raise ValueError(value)
    return parse(value)


def typed(record: dict) -> dict | None:
    """Return the record with values cast to their column types, or None if any cast fails."""
    column_types = zip(COLUMNS[6:], ["int", "int", "double", "boolean", "timestamp"])
    try:
        return record | {
            name: cast_value(record[name], type_name)
            for name, type_name in column_types
            if record[name]
        }
    except ValueError:
        return None


def parse_string_records(files: Sequence[dict]) -> list[dict]:
    rows = []
    for file in files:
        _, header, records = parse_export_file(file["file_name"], file["body"])
        for fields in records:
            if len(fields) == len(header):
                values_by_column = dict(zip(header, fields))
                rows.append(
                    {"file_name": file["file_name"]}
                    | {c: values_by_column.get(c) for c in COLUMNS}
                )
    return rows


def parse_accepted_records(files: Sequence[dict]) -> list[dict]:
    return [row for row in map(typed, parse_string_records(files)) if row]


def _parse_timestamp(text: str) -> datetime:
    return datetime.strptime(text, "%d/%m/%Y %H:%M:%S").replace(tzinfo=UTC)
