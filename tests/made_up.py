"""Synthetic rows and tables for tests. Much of the data is intentionally malformed."""

import csv
import io
import itertools
import math
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from keepline import schema
from keepline.functions.forms import ALLOWED_VALUES
from keepline.operators.evaluation import select_valid_outcomes

NAN, INF = math.nan, math.inf

TABLE_TYPES = {
    "subscribers": schema.RAW_TYPES,
    "export_lines": schema.LINE_TYPES,
    "form_requests": schema.REQUEST_TYPES,
    "legacy_scores": {
        "customer_id": "string",
        "scored_at": "timestamp",
        "score": "double",
        "actual_churn": "int",
    },
    "model_inputs": {
        "feature": "string",
        "slot": "int",
        "classes": "texts",
        "center": "double",
        "spread": "double",
    },
    "model_nodes": {
        "node_id": "bigint",
        "tree_no": "int",
        "node_depth": "int",
        "is_leaf": "boolean",
        "feature": "string",
        "threshold": "double",
        **dict.fromkeys(["yes_id", "no_id", "missing_id"], "bigint"),
        **dict.fromkeys(["leaf_value", "gain", "cover"], "double"),
    },
    "campaign_plans": {
        **dict.fromkeys(["plan_id", "arpu", "promo_cost", "customer_base"], "bigint"),
        **dict.fromkeys(["effectiveness_pct", "horizon_months"], "int"),
    },
    "overview_filters": {
        "filter_id": "bigint",
        "cities": "texts",
        "plans": "texts",
        "networks": "texts",
    },
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "texts": pa.list_(pa.string()),
    "doubles": pa.list_(pa.float64()),
}

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "jakarta",
    "Yes ",
    "*",
    "=",
    "all",
    "café",
    "café",
    "～",
    "\U0001f3dd",
]
EDGE_CASE_STRINGS += [
    "it's",
    'a "b", c',
    "back\\slash",
    "two\r\nlines\n",
    "${spark.master}",
]
EDGE_CASE_INTS = [None, -1, 0, 6, 72, 73, 100, 101, 999]
EDGE_CASE_DOUBLES = [None, NAN, INF, -INF, -1.0, -0.0, 0.5, 2.5, 7.0, 5000.25]
EDGE_CASE_SCORES = [None, NAN, -1, 64, -0.0, 0, 0.3, 0.4, 0.5, 0.7, 1]
EDGE_CASE_QUOTAS = [
    None,
    "",
    "999",
    "999.0",
    "999.5",
    " 50 ",
    "50\n",
    "\t5",
    "-7.9",
    "7.",
    ".5",
    "+5",
    "1e3",
    "2,5",
    "٥",
]
EDGE_CASE_QUOTAS += [
    "2147483647.9",
    "2147483648",
    "9" * 400,
    "unlimited",
    "Unlimited ",
    " 10 GB",
    "25GB",
    "999 GB",
    "1.5 GB",
]


def make_arrow_table(
    rows: Sequence[Mapping], column_types: Mapping[str, str]
) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )


def frame(
    spark: SparkSession, rows: Sequence[Mapping], column_types: Mapping[str, str]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, column_types))


def make_outcomes_df(
    spark: SparkSession, scores_and_labels: Sequence[tuple[float | None, int | None]]
) -> DataFrame:
    rows = [
        {"score": score, "actual_churn": label} for score, label in scores_and_labels
    ]
    return select_valid_outcomes(
        frame(spark, rows, {"score": "double", "actual_churn": "int"})
    )


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_TYPES[name]),
            output_dir / f"{name}.parquet",
            write_statistics=False,
        )
    return str(output_dir)


def profile(rng: random.Random) -> dict:
    """Generate valid form fields, plus the quota in export format."""
    fields = {name: rng.choice(options) for name, options in ALLOWED_VALUES.items()}
    return fields | {
        schema.QUOTA: fields[schema.FORM_QUOTA].removesuffix(" GB"),
        schema.AGE: rng.randint(18, 65),
        schema.TENURE: rng.choice([rng.randint(0, 7), rng.randint(0, 72)]),
        schema.FEE: round(min(500, 10 + rng.gammavariate(3, 40)), 2),
        schema.COMPLAINTS: rng.choice([0, 0, 1, 1, 2, 3, 10]),
        schema.SATISFACTION: rng.randint(1, 5),
        schema.USAGE: round(rng.expovariate(1 / 15), 2),
        schema.LOGINS: rng.randint(0, 12),
    }


def make_subscriber(number: int, **overrides: object) -> dict:
    """Build a valid raw subscriber record. Low satisfaction makes churn more likely."""
    rng = random.Random(number)
    fields = profile(rng)
    churned = rng.random() < (0.7 if fields[schema.SATISFACTION] <= 2 else 0.1)
    return {
        "ingest_seq": number,
        "customer_id": f"CUST-{number:05d}",
        **fields,
        "churn": int(churned),
        **overrides,
    }


def request(number: int, **overrides: object) -> dict:
    """Build a valid form request, with optional field overrides."""
    requested_at = datetime(2026, 3, 1, 12, tzinfo=UTC)
    timestamps = {"requested_at": requested_at, "received_at": requested_at}
    return {
        "request_id": number,
        "customer_id": "CUST-00001",
        **timestamps,
        **profile(random.Random(number)),
        **overrides,
    }


def csv_line(record: Mapping, quote_all: bool = False) -> str:
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    )
    writer.writerow([record[name] for name in schema.RECORD_TYPES])
    return buffer.getvalue().removesuffix("\r\n")


def export_lines(texts: Sequence[str | None], lines_per_file: int = 100) -> list[dict]:
    """Build export line records, grouping the texts into CSV files that each start with a header."""
    lines = []
    for file_no, batch in enumerate(itertools.batched(texts, lines_per_file)):
        for line_no, text in enumerate(
            [",".join(schema.RECORD_TYPES), *batch], start=1
        ):
            lines.append(
                dict(
                    zip(
                        schema.LINE_TYPES,
                        (len(lines) + 1, f"{file_no}.csv", line_no, text),
                    )
                )
            )
    return lines


def generate_corrupted_lines(rng: random.Random, count: int) -> list[str | None]:
    """Generate export lines, about 40% of which have a character or field inserted, deleted or replaced."""
    fragments = [
        '"',
        '""',
        ",",
        "",
        " ",
        "-",
        ".",
        "x",
        "1e3",
        "1234567890",
        "٥",
        "\n",
        ";",
        '","',
        "NaN",
    ]
    lines: list[str | None] = [
        None,
        "",
        ",".join(schema.RECORD_TYPES),
        "," * 17,
        '""' + "," * 17,
        '""""' + "," * 17,
    ]
    for i in range(count):
        record = make_subscriber(
            i, customer_id=f"CUST-{rng.choice([7, rng.randint(200, 600)]):05d}"
        )
        if rng.random() < 0.3:
            record[schema.CITY] = rng.choice(EDGE_CASE_STRINGS)
            record[rng.choice(list(schema.RECORD_TYPES))] = None
        line = csv_line(record, quote_all=rng.random() < 0.2)
        if rng.random() < 0.4:
            offset = rng.randint(0, len(line))
            line = (
                line[:offset]
                + rng.choice(fragments)
                + line[offset + rng.randint(0, 1) :]
            )
        lines.append(line)
    return lines


def generate_random_trees(
    rng: random.Random,
    features: Sequence[str],
    max_depths: Sequence[int],
    stop: float = 0.2,
) -> list[dict]:
    """Generate a shuffled table of tree nodes. Features repeat along paths, and thresholds often equal an input value."""
    node_ids = iter(rng.sample(range(10**6), 20_000))
    nodes = []

    def build_subtree(tree_no: int, depth: int) -> dict:
        node_id = next(node_ids)
        node = {"node_id": node_id, "tree_no": tree_no, "node_depth": depth}
        if depth == max_depths[tree_no] or (depth and rng.random() < stop):
            node |= {
                "is_leaf": True,
                "feature": "",
                "threshold": 0.0,
                "yes_id": node_id,
                "no_id": node_id,
                "missing_id": node_id,
            }
            node |= {
                "leaf_value": rng.uniform(-1.0, 1.2),
                "gain": 0.0,
                "cover": rng.uniform(1, 50),
            }
        else:
            yes_child = build_subtree(tree_no, depth + 1)
            no_child = build_subtree(tree_no, depth + 1)
            node |= {
                "is_leaf": False,
                "feature": rng.choice(features),
                "threshold": rng.randint(-2, 5) / 2,
            }
            children = {
                "yes_id": yes_child,
                "no_id": no_child,
                "missing_id": rng.choice([yes_child, no_child]),
            }
            node |= {name: child["node_id"] for name, child in children.items()}
            node |= {
                "leaf_value": 0.0,
                "gain": rng.uniform(0, 9),
                "cover": yes_child["cover"] + no_child["cover"],
            }
        nodes.append(node)
        return node

    for tree_no in range(len(max_depths)):
        build_subtree(tree_no, 0)
    return rng.sample(nodes, len(nodes))


def model_inputs(rng: random.Random) -> list[dict]:
    """Generate feature metadata: approximate scaling parameters and unsorted class lists that each omit a value in use."""
    categories = {
        **ALLOWED_VALUES,
        schema.TENURE_GROUP: ("0-6", "6-12", "12-24", "24-48", "48-72"),
    }
    scaling_params = dict(
        zip(
            schema.SCALED_COLUMNS,
            [(40, 14), (30, 20), (130, 60), (15, 15), (6, 3), (9, 3), (0.1, 0.2)],
        )
    )
    rows = []
    for slot, name in enumerate(schema.FEATURES):
        classes = (
            rng.sample([*categories[name][1:], "it's"], len(categories[name]))
            if name in schema.ENCODED_COLUMNS
            else []
        )
        center, scale = scaling_params.get(name, (0, 1))
        rows.append(
            {
                "feature": name,
                "slot": slot,
                "classes": classes,
                "center": center,
                "spread": scale,
            }
        )
    return rows[::-1]


def awkward_tables() -> dict[str, list[dict]]:
    """Build a small version of each table, with a hot key in a third of the rows and edge cases in about 8% of cells."""
    rng = random.Random(7)

    def inject_edge_cases(row: dict, column_types: Mapping[str, str]) -> dict:
        edge_cases = {
            "string": EDGE_CASE_STRINGS,
            "int": EDGE_CASE_INTS,
            "double": EDGE_CASE_DOUBLES,
        }
        for name, dtype in column_types.items():
            if name in (schema.QUOTA, schema.FORM_QUOTA) and rng.random() < 0.3:
                row[name] = rng.choice(EDGE_CASE_QUOTAS)
            elif rng.random() < 0.08:
                row[name] = rng.choice(edge_cases[dtype])
        return row

    def make_skewed_id(number: int) -> str:
        return "CUST-00042" if rng.random() < 1 / 3 else f"CUST-{number:05d}"

    corruptible_columns = {**schema.PROFILE_TYPES, "churn": "int"}
    subscribers = [
        inject_edge_cases(
            make_subscriber(i, customer_id=make_skewed_id(i % 450)), corruptible_columns
        )
        for i in range(500)
    ]

    requests = []
    for i in range(500):
        requested_at = datetime(2026, 3, 30, tzinfo=UTC) + timedelta(
            hours=rng.randint(0, 72)
        )
        delay = timedelta(seconds=rng.choice([-60, 0, 3600, 3600.000001, 900_000]))
        customer_id = (
            None if rng.random() < 0.05 else make_skewed_id(rng.randint(380, 480))
        )
        row = request(
            i,
            customer_id=customer_id,
            requested_at=requested_at if i % 20 else None,
            received_at=requested_at + delay,
        )
        requests += [
            row if i % 3 else inject_edge_cases(row, schema.FORM_TYPES)
        ] * rng.choice([1, 1, 1, 2, 5])

    scores = [
        {
            "customer_id": f"CUST-{i:05d}",
            "scored_at": rng.choice(
                [
                    None,
                    *[
                        datetime(2026, month, 30, 19, tzinfo=UTC)
                        for month in (1, 6, 12)
                    ],
                ]
            ),
            "score": rng.choice([rng.random(), rng.choice(EDGE_CASE_SCORES)]),
            "actual_churn": rng.choice([0, 0, 0, 0, 1, 1, 1, None, 2]),
        }
        for i in range(30, 480)
    ]
    return {
        "subscribers": rng.sample(subscribers, len(subscribers)),
        "export_lines": export_lines(generate_corrupted_lines(rng, 600)),
        "form_requests": rng.sample(requests, len(requests)),
        "legacy_scores": scores,
        "model_inputs": model_inputs(rng),
        "model_nodes": generate_random_trees(
            rng, schema.FEATURES[1:], [0, 1, 2, 3, 4, 5, 5, 5, 5, 0]
        ),
        "campaign_plans": [
            {"plan_id": 1},
            {"plan_id": 2, "arpu": 0, "promo_cost": 0, "horizon_months": 0},
            {"plan_id": 3, "effectiveness_pct": 0, "customer_base": 3},
            {"plan_id": 4, "effectiveness_pct": -35, "customer_base": -1001},
            {
                "plan_id": 5,
                "arpu": 1,
                "promo_cost": 1,
                "effectiveness_pct": 1,
                "customer_base": 2**53 + 1,
            },
        ],
        "overview_filters": [
            {"filter_id": 1, "plans": []},
            {
                "filter_id": 2,
                "cities": ["Medan", "Medan", None, "Bandung"],
                "plans": ["Prabayar", None],
            },
            {"filter_id": 3, "cities": [None]},
            {"filter_id": 4, "cities": ["*", "", "=", "café"], "networks": []},
            {"filter_id": 5, "networks": ["5G", "Fiber"]},
            {"filter_id": 6, "cities": ["Nowhere"]},
            {"filter_id": -7, "plans": [None]},
        ],
    }
