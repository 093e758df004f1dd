"""Small hand-written test datasets. All shops, texts and corrupt files are synthetic."""

from __future__ import annotations

import gzip
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from labelmend.model.classifier import Classifier
from labelmend.model.network import Weights

NOON = datetime(2026, 7, 1, 12, tzinfo=UTC)
HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_LISTING_FIELDS = {
    **dict.fromkeys(
        ["shop", "item", "title", "note", "category", "segment"], pa.string()
    ),
    "flagged": pa.int32(),
    "tax_code": pa.int32(),
    "price": pa.float64(),
    "in_stock": pa.bool_(),
    "updated_at": _TIMESTAMP_TYPE,
}
LISTING_SCHEMA = pa.schema({"row_id": pa.int64(), **_LISTING_FIELDS})
REVISION_SCHEMA = pa.schema(
    {
        "revision_id": pa.int64(),
        **_LISTING_FIELDS,
        "withdrawn": pa.bool_(),
        "received_at": _TIMESTAMP_TYPE,
    }
)


def make_listing(
    row_id: int, title: str | None = "Steel bolt", **overrides: object
) -> dict:
    defaults = {
        "row_id": row_id,
        "shop": "A",
        "item": str(row_id),
        "title": title,
        "note": "M8",
        "category": "HARDWARE",
        "segment": "north",
        "flagged": 0,
        "tax_code": 21,
        "price": 1.5,
        "in_stock": True,
        "updated_at": NOON,
    }
    return defaults | overrides


def revision(revision_id: int, item: str | None, **overrides: object) -> dict:
    revision_fields = {
        "revision_id": revision_id,
        "withdrawn": False,
        "received_at": NOON + HOUR,
    }
    return make_listing(0, item=item) | revision_fields | overrides


LISTINGS = [
    make_listing(
        -(2**63),
        "Green tea",
        note="tea-bags",
        category="FOOD",
        segment="south",
        tax_code=7,
    ),
    make_listing(-7, "steel nut", category="Hardware"),
    make_listing(
        0, "Baker's flour", note="1.5kg", category="FOOD", flagged=None, tax_code=7
    ),
    make_listing(1),
    make_listing(
        2,
        'Café "noir"; ground',
        note=" 250g\r\nback\\slash\\",
        category="Other",
        price=None,
    ),
    make_listing(3, "STEEL BOLT", note="m8", category="food", flagged=2, segment=None),
    make_listing(
        4, "Spool", note="", category="3D printing", in_stock=None, updated_at=None
    ),
    make_listing(5, category="FOOD", flagged=1),
    make_listing(6, category=None, segment="south", tax_code=None),
    make_listing(7, "Green tea", note=None, category=None, flagged=None),
    make_listing(
        8,
        "Black tea",
        note="loose",
        item=None,
        category="Food",
        flagged=1,
        segment="007",
    ),
    make_listing(
        9, "Wool sock", note="blue", category="CLOTHES", segment=None, flagged=1
    ),
    make_listing(10, shop="a_b", item="c", category=None, segment="NA"),
    make_listing(
        11,
        "Green tea",
        note="NA",
        shop="a",
        item="b_c",
        category=None,
        segment="north/east",
    ),
    make_listing(12, item="5", category="FOOD", flagged=1),
    make_listing(
        13,
        "Tea tea",
        note="null",
        item="6",
        category="FOOD",
        updated_at=NOON + MICROSECOND,
    ),
    make_listing(
        14,
        "新品\u00a0tea\rpot",
        note="🙂\ttea\n",
        shop=None,
        category=None,
        segment="North",
    ),
    make_listing(15, "#tea", note="--", category="", flagged=1, segment="south "),
    make_listing(16, "bolt steel bolt", category="hardware", flagged=1, segment=""),
    make_listing(
        17,
        "",
        note="",
        shop="",
        item="",
        category=" toys",
        segment="islands",
        price=-1e300,
    ),
    make_listing(18, "tea", note="green", category=None, segment="islands"),
    make_listing(19, None, category="unknown", segment="east"),
    make_listing(
        2**40, "Green tea", note="nut", category="FOOD", segment="east", tax_code=7
    ),
    make_listing(2**63 - 1, "Drone", note="steel", category="drones", tax_code=99),
]

REVISIONS = [
    revision(1, "1", category=None, updated_at=NOON + HOUR),
    revision(1, "1", category=None, updated_at=NOON + HOUR),
    revision(2, "1", category="FOOD", updated_at=NOON - 47 * HOUR),
    revision(3, "5", withdrawn=True),
    revision(4, "5", flagged=1, updated_at=NOON - 47 * HOUR - MICROSECOND),
    revision(
        5, "6", title="Green tea", category="food", withdrawn=None, updated_at=None
    ),
    revision(6, "new", title="Black tea", note="loose", flagged=1, segment=None),
    revision(
        7,
        "new",
        title="Black tea",
        note="loose",
        category="Food",
        flagged=1,
        segment=None,
    ),
    revision(8, None, note=None, category=None, updated_at=NOON + HOUR + MICROSECOND),
    revision(9, "gone", withdrawn=True, category=None),
    revision(
        10,
        "4",
        title=None,
        category=None,
        updated_at=None,
        received_at=NOON + 30 * HOUR,
    ),
    revision(
        11,
        "7",
        category="Drones",
        updated_at=NOON + 12 * HOUR,
        received_at=NOON + 40 * HOUR,
    ),
    revision(12, "-7", category="Hardware", price=9.0, updated_at=NOON + MICROSECOND),
]

PREDICTION_FILES = {
    "cat_predicted_north.csv": [
        "text,prediction,segment,pk",
        "Steel bolt_M8,HARDWARE,north,A_5",
        "Steel bolt_M8,HARDWARE,north,A_5",
        '"two\r\nlines, ""quoted"" \\",FOOD,north,A_7',
        ',"",,A_1',
        "no key,FOOD,007,",
        "too,few",
        "one,field,too,many,A_6",
    ],
    "cat_predicted_south.csv": [
        "pk,scored_at,prediction,extra,segment",
        "A_6,NA,FOOD,x,south",
        "A_7,nan,HARDWARE,, south",
        "nobody_1,,TOYS,,lakes",
        "A_-7,,HARDWARE,,south",
    ],
    "cat_predicted_none.csv": ["text,prediction,segment,pk"],
    "cat_pred/part-0.csv": ["prediction,pk", "FOOD,A_0"],
    "cat_pred_15.csv": ["text,prediction,segment,pk", "short name,FOOD,north,A_1"],
    "Cat_Predicted_draft.csv": [
        "text,prediction,segment,pk",
        "wrong case,FOOD,north,A_1",
    ],
    "catXpredicted_north.csv": [
        "text,prediction,segment,pk",
        "no underscore,FOOD,north,A_1",
    ],
}

_HEADER = (
    "shop;item;title;note;category;segment;flagged;tax_code;price;in_stock;updated_at"
)
_MIXED_CSV = "\n".join(
    [
        _HEADER,
        "A;007; Steel bolt ;NA;;north;0;-21;1.50;TRUE;29/02/2024 23:59:59",
        'A;008;"tea; ""green""";"two\r\nlines\\";Food;NA;1;"";;;',
        "",
        'A;009;12" pipe;lone\rreturn;null;;;;-3;false;',
        "A;007;Green tea;loose;;south;;;;;",
        "A;010;too;few",
        "A;011;a;b;c;d;0;7;1;true;01/01/2026 00:00:00;",
        "A;012;a;b;c;d;yes;;;;",
        "A;013;a;b;c;d;;1234567890;;;",
        "A;014;a;b;c;d;;;12,50;;",
        "A;015;a;b;c;d;;;;1;",
        "A;016;a;b;c;d;;;;;29/02/2026 00:00:00",
        "A;017;a;b;c;d;;;;;01/01/2026 24:00:00",
        'A;018;a;b;c;d;"1\n";;;;',
        "A;019;a;b;c;d; 1;;;;",
        " ",
    ]
).encode()
_REORDERED_CSV = (
    "\ufeff\r\nflagged;shelf;segment;category;note;title;item;shop\r\n"
    '1;12;007;FOOD;M8;Steel nut;1;"B"\r\n\r\n0;1.5;;DÉCOR;;Café;;B\r\n'
).encode()

EXPORT_FILES = {
    "mixed.csv": _MIXED_CSV,
    "sent again 100%+.csv.gz": gzip.compress(_MIXED_CSV),
    "reordered.csv": _REORDERED_CSV,
    "two_members.csv.gz": gzip.compress(_REORDERED_CSV[:70])
    + gzip.compress(_REORDERED_CSV[70:]),
    "header_only.csv": _HEADER.encode(),
    "blank.csv": b"\xef\xbb\xbf\n\r\n",
    "nothing_packed.csv.gz": gzip.compress(b""),
    "commas.csv": _MIXED_CSV.replace(b";", b","),
    "cut_off.csv.gz": gzip.compress(_MIXED_CSV)[:-5],
    "not_packed.csv.gz": _MIXED_CSV,
    "latin.csv": _MIXED_CSV + "\nA;1;Café;;;;;;;;".encode("latin-1"),
}


def make_keyword_model(
    hardware_words: Sequence[str] = ("steel", "bolt", "nut"), seed: int = 0
) -> Classifier:
    """Build a noisy classifier: ``hardware`` for the given words, ``food`` for tea or no known words."""
    words = [*hardware_words, "tea", "green", "baker's"]
    classes = ["OTHER", "Unknown", "food", "hardware", "other"]
    rng = np.random.default_rng(seed)
    shapes = [(1000, 8), (8,), (8, 5), (5,)]
    weights = Weights(*(rng.integers(-2, 3, shape) / 16 for shape in shapes)).astype(
        np.float32
    )
    weights.hidden[1 : len(hardware_words) + 1, 0] += 1
    weights.hidden[len(hardware_words) + 1 : len(words) + 1, 1] += 1
    weights.output[0, 3] = weights.output[1, 2] = 3
    weights.output_bias[2] = 1
    return Classifier(words, classes, weights)


MODELS = {
    "v1": make_keyword_model(["wool"], seed=1),
    "v2": make_keyword_model(),
    "latest": make_keyword_model(),
}


def create_listings_df(
    spark: SparkSession, rows: Sequence[dict] = LISTINGS
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), LISTING_SCHEMA))


def create_revisions_df(
    spark: SparkSession, rows: Sequence[dict] = REVISIONS
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), REVISION_SCHEMA))


def encode_prediction_file(name: str) -> bytes:
    return "".join(f"{line}\n" for line in PREDICTION_FILES[name]).encode()


def write_files(output_dir: Path, files: dict[str, bytes]) -> str:
    for name, body in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(body)
    return str(output_dir)


def write_tables(output_dir: Path, empty: bool = False) -> str:
    prediction_records = [
        {"file_name": name, "record_no": record_no, "raw_record": line}
        for name, records in PREDICTION_FILES.items()
        for record_no, line in enumerate(records)
    ]
    prediction_records.append(
        {
            "file_name": "cat_predicted_headless",
            "record_no": 1,
            "raw_record": "a,B,c,A_1",
        }
    )
    files = EXPORT_FILES | {"no_bytes.csv": b"", "no_bytes.csv.gz": b""}
    tables = {
        "listings": pa.Table.from_pylist(LISTINGS[::-1], LISTING_SCHEMA),
        "listing_revisions": pa.Table.from_pylist(REVISIONS, REVISION_SCHEMA),
        "prediction_records": pa.Table.from_pylist(prediction_records[::-1]),
        "export_files": pa.table(
            {"file_name": list(files), "body": list(files.values())}
        ),
    }
    for name, table in tables.items():
        pq.write_table(table[:0] if empty else table, output_dir / f"{name}.parquet")
    model_rows = [_model_to_row(version, model) for version, model in MODELS.items()]
    pq.write_table(
        pa.Table.from_pylist(model_rows), output_dir / "stored_models.parquet"
    )
    return str(output_dir)


def _model_to_row(version: str, model: Classifier) -> dict:
    weight_columns = ("hidden_weights", "hidden_bias", "output_weights", "output_bias")
    arrays = {
        name: array.tolist() for name, array in zip(weight_columns, model.weights)
    }
    return {
        "model_version": version,
        "words": model.words,
        "classes": model.classes,
        **arrays,
    }
