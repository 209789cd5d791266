"""Small tables of edge-case rows. All houses, requests, log lines and corrupted text are synthetic test data."""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hearthmark.columns import (
    CONTRACT_FIELDS,
    CONTRACT_NUMERIC,
    CONTRACT_TEXT,
    FEATURE_TYPES,
    MODEL_COLUMNS,
)
from hearthmark.contract import FIELD_KINDS
from hearthmark.sources.tables import SCHEMAS, TRIAL_SETTINGS

# Half an hour before a daylight saving time gap in the session time zone.
START = datetime(2025, 3, 9, 1, 30)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
    "map<string, string>": pa.map_(pa.string(), pa.string()),
    SCHEMAS["tuning_trials"]["settings"]: pa.struct(
        dict.fromkeys(TRIAL_SETTINGS, pa.float64())
    ),
}

CATEGORY_VALUES = ["Ex", "Gd", "TA", "None", "Lö's ${x}\\", "5"]
_EDGE_CASE_STRINGS = [
    None,
    "",
    "gd",
    " Gd",
    "Gd\t",
    " TA",
    "nan",
    "NA",
    "1e3",
    "12\n",
    "É",
    "é",
    "Ａ",
    "\U0001f3e0",
]


def write_tables(folder: Path, part: str = "part-0", **tables: list[dict]) -> str:
    """Write each table as a part file in its ``<name>.parquet`` directory. Omitted columns are null."""
    for name, rows in tables.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[data_type]
                for column, data_type in SCHEMAS[name].items()
            }
        )
        Path(folder, f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            Path(folder, f"{name}.parquet", f"{part}.parquet"),
        )
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def row(table: str, *values: object) -> dict:
    return dict(zip(SCHEMAS[table], values))


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_valid_house(**overrides: object) -> dict:
    return {
        **dict.fromkeys(CONTRACT_NUMERIC, 3),
        **dict.fromkeys(CONTRACT_TEXT, "Gd"),
        **overrides,
    }


def field_rules() -> list[dict]:
    limits = {"lot_area": (None, nan), "gr_liv_area": (0.0, 8000.0)}
    numeric_rules = [
        row("field_rules", f, FIELD_KINDS[f], *limits.get(f, (0.0, 10.0)))
        for f in CONTRACT_NUMERIC
    ]
    return numeric_rules + [
        row("field_rules", f, "text", None, None, [*CATEGORY_VALUES, None, "Ex", "Po"])
        for f in CONTRACT_TEXT
    ]


def _make_features(rng: random.Random) -> dict:
    values_by_type = {
        "int": [0, 0, 0, 1, 2, 3, 5, 7, 8, 10, None],
        "double": [0.0, -0.0, 0.5, 2.0, 2.0, 2.0001, 3.25, 7.0, 9.75, None, nan, inf],
    }
    house = {
        name: rng.choice(
            values_by_type.get(data_type)
            or (CATEGORY_VALUES if rng.random() < 0.85 else _EDGE_CASE_STRINGS)
        )
        for name, data_type in FEATURE_TYPES.items()
    }
    area = rng.choice(
        [rng.uniform(500, 4500), rng.uniform(500, 4500), 4000.0, 4200.0, nan]
    )
    overrides = {
        "gr_liv_area": area,
        "pool_area": None,
        "pool_qc": None,
        "misc_val": 7,
        "street": "Tarmac",
    }
    boundary_values = {
        "garage_yr_blt": rng.choice([1950, 2010, 2011, None]),
        "tot_rms_abv_grd": rng.randint(-1, 6),
    }
    return {**house, **overrides, **boundary_values, "lot_frontage": rng.gauss(0, 50)}


def _make_houses(rng: random.Random) -> list[dict]:
    houses = [_make_features(rng) for _ in range(90)]
    houses += [
        {**_make_features(rng), **{f: original[f] for f in CONTRACT_FIELDS}}
        for original in houses[:6] + houses[:1] * 45
    ]
    houses += [
        {},
        {},
        {**houses[7], "year_built": 1900, "year_remod_add": 1950, "overall_qual": 11},
    ]
    prices = [None, nan, inf, 0.0, -5.0, 150_000.0, 150_000.0] + [
        1000.0 * rng.randint(30, 1200) for _ in range(40)
    ]
    return [
        {**house, "house_id": house_id, "sale_price": rng.choice(prices)}
        for house_id, house in enumerate(houses, -3)
    ]


def _make_listings(rng: random.Random) -> list[dict]:
    rows = [
        {**_make_features(rng), "listing_id": i, "batch_id": i % 6, "mo_sold": None}
        for i in range(48)
    ]
    rows += [
        rows[0],
        {**rows[1], "listing_id": 99},
        {**rows[2], "listing_id": 98, "fireplaces": 11, "full_bath": -1},
    ]
    return rows + [
        {
            **rows[3],
            "listing_id": 97,
            "neighborhood": "Unseen",
            "pool_area": 4,
            "pool_qc": "Ex",
        }
    ]


def format_csv_line(cells: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(cells)
    return buffer.getvalue()


def make_csv_files() -> dict[str, list[str]]:
    def to_csv_lines(header: list[str], *houses: dict) -> list[str]:
        return [
            format_csv_line(header),
            *(
                format_csv_line([house.get(name, "") for name in header])
                for house in houses
            ),
        ]

    train_columns = ["house_id", *CONTRACT_FIELDS, "sale_price", "mas_vnr_type"]
    house_a = make_valid_house(
        house_id=2**53 + 1, sale_price="1e5", mas_vnr_type="None"
    )
    house_b = make_valid_house(
        house_id=2,
        sale_price="NA",
        mas_vnr_type='Brick, "old"',
        fireplaces="",
        full_bath="2.0",
    )
    upload_columns = list(CONTRACT_FIELDS)
    return {
        "train/good.csv": ["", *to_csv_lines(train_columns, house_a, house_b), ""],
        "train/reordered.csv": to_csv_lines(
            train_columns[::-1], {**house_a, "house_id": 3, "overall_qual": 9}
        ),
        "train/no_ids.csv": to_csv_lines(train_columns[1:], house_a, house_b),
        "train/only_header.csv": to_csv_lines(train_columns[:4]),
        "train/only_blank.csv": ["", ""],
        "train/narrow.csv": to_csv_lines(train_columns[:-3], house_a),
        "train/same_id.csv": to_csv_lines(
            train_columns, {**house_a, "house_id": "NA"}, {**house_b, "house_id": ""}
        ),
        "train/same_row.csv": to_csv_lines(
            train_columns, house_b, {**house_b, "house_id": 7, "fireplaces": "NA"}
        ),
        "train/prices.csv": to_csv_lines(
            train_columns,
            {**house_a, "sale_price": "0"},
            {**house_b, "sale_price": " 5"},
        ),
        "train/values.csv": to_csv_lines(
            train_columns,
            {**house_a, "fireplaces": "11", "half_bath": "null", "lot_area": "-4"},
        ),
        "train/ragged.csv": [
            'a,b,a,"c,d",',
            '1,"NA",x,"",N/A,surplus',
            "2",
            " ",
            '"3",na,,"é",1e3',
        ],
        "upload/good.csv": to_csv_lines(
            upload_columns[::-1],
            *(make_valid_house(gr_liv_area=900 + 7 * n) for n in range(205)),
        ),
        "upload/token.csv": to_csv_lines(
            upload_columns,
            make_valid_house(bsmt_qual="None"),
            make_valid_house(bsmt_qual="None", full_bath="3.0"),
        ),
        "upload/null.csv": to_csv_lines(
            upload_columns,
            make_valid_house(),
            make_valid_house(bsmt_qual="NA", full_bath="1.5"),
        ),
        "upload/extra.csv": to_csv_lines(
            [*upload_columns[1:], "remark"], make_valid_house()
        ),
        "upload/only_header.csv": to_csv_lines(upload_columns),
    }


def _make_csv_lines() -> list[dict]:
    return [
        row("csv_lines", path, 1 + 1500 * index, line)
        for path, lines in make_csv_files().items()
        for index, line in enumerate(lines)
    ]


def _make_predict_requests() -> list[dict]:
    valid = make_valid_house()
    incomplete = {
        f: v
        for f, v in make_valid_house().items()
        if f not in ("lot_area", "ms_zoning")
    }
    edge_case_values = [
        None,
        True,
        "7",
        " 7",
        "7.0",
        7.0,
        7.5,
        "1e1",
        1e1,
        11,
        -0.5,
        "NaN",
        "",
        [1],
        {"a": 1},
        5,
        "5",
        "gd",
    ]
    single_payloads = [
        valid,
        incomplete,
        {**valid, "Remark": None},
        {},
        make_valid_house(bsmt_qual="None", neighborhood=CATEGORY_VALUES[4]),
    ]
    single_payloads += [
        make_valid_house(**{f: v})
        for v in edge_case_values
        for f in ("fireplaces", "lot_area", "central_air")
    ]
    house_lists = [
        [valid],
        [valid] * 100,
        [valid] * 101,
        [],
        None,
        valid,
        json.dumps([valid]),
    ]
    batch_payloads = [{"houses": houses} for houses in house_lists]
    batch_payloads += [
        {"houses": [valid, incomplete, None, 3, [valid], json.dumps(valid)], "x": 1},
        {"houses": [valid], "": 0},
        valid,
    ]
    valid_json = json.dumps(valid)
    malformed_bodies = [
        None,
        "",
        "null",
        "[]",
        "3",
        valid_json[:-9],
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        valid_json + " x",
    ]
    malformed_bodies.append(valid_json.replace('"', "'"))
    edge_case_bodies = [
        f" \n{valid_json}\t",
        '{"fireplaces": "x", ' + valid_json[1:],
        valid_json[:-1] + ', "fireplaces": "x", "y": 1, "y": 2}',
    ]
    requests = [
        ("/predict", body)
        for body in [
            *map(json.dumps, single_payloads),
            *malformed_bodies,
            *edge_case_bodies,
        ]
    ]
    requests += [
        ("/predict/batch", body)
        for body in [*map(json.dumps, batch_payloads), *malformed_bodies]
    ]
    request_ids = [None, "", "r"]
    clients = [None, "", "produksi", "smoke"]
    return [
        row(
            "predict_requests",
            i,
            f"svc-{i % 2}",
            timestamp_at(3000 * i),
            route,
            request_ids[i % 3],
            clients[i % 4],
            body,
        )
        for i, (route, body) in enumerate(requests, 1)
    ]


def _make_log_record(rng: random.Random, second: int) -> dict:
    request_id = rng.choice(
        ["a", "a-1", "a-1-2", "a-x", "b", "b-", "b-07", "12", "1e5", "true", None, 12]
    )
    record = {
        "ts": timestamp_at(second).isoformat(),
        "request_id": request_id,
        "trace": {"depth": [1, 2]},
    }
    event_draw = rng.random()
    if event_draw < 0.4:
        house = {
            field: value
            for field, value in _make_features(rng).items()
            if field in CONTRACT_FIELDS[:-1]
        }
        house = {
            field: value
            for field, value in house.items()
            if value == value and value != inf
        }
        prices = [rng.uniform(0, 1.2e6), rng.uniform(0, 3e5), 100_000, -1, "5", None]
        record |= {
            "event": "prediksi",
            **house,
            "prediksi": rng.choice(prices),
            "half_bath": "1",
        }
        record |= {"latency_ms": rng.choice([1, 7.5, 900, True])}
        record |= {"klien": rng.choice([None] * 8 + ["Produksi", 3])}
    elif event_draw < 0.9:
        paths = [
            "/predict",
            "/predict",
            "/predict/batch",
            "/metrics",
            "/metrics/",
            "/Health",
            "/predicted",
            None,
        ]
        statuses = (
            [500, 422, 422, 503, 200]
            if second % 3600 < 1500
            else [200] * 9 + [None, "500", 2**40, 200.5]
        )
        record |= {
            "event": "http_request",
            "method": rng.choice(["POST"] * 4 + ["post", None]),
        }
        record |= {"path": rng.choice(paths), "status": rng.choice(statuses)}
        record |= {
            "durasi_ms": rng.choice(
                [-1, 5, 500, 500.1, 9000, None, "3", rng.uniform(0, 300)]
            )
        }
    elif event_draw < 0.94:
        targets = [
            "registry:v7",
            "registry:v012",
            "registry:v1234567890",
            "registry:v3\n",
            "file:a",
            None,
            4,
        ]
        record |= {"event": "model_reload_sukses", "ke": rng.choice(targets)}
    else:
        fields = [["b", "a", None], ["é", 3], "a", [], None]
        record |= {
            "event": rng.choice(
                ["request_ditolak", "request_ditolak", "Prediksi", "", None, 7]
            )
        }
        record |= {"field": rng.choice(fields)}
    if rng.random() < 0.05:
        record["ts"] = rng.choice(
            [
                None,
                5,
                "2025-03-09 02:00:00",
                "2025-02-30T00:00:00",
                "2025-03-09T02:00:00Z",
            ]
        )
    return record


def _make_service_log(rng: random.Random) -> list[dict]:
    mutations = [
        lambda line: line[:-7],
        lambda line: line + line,
        lambda line: f"{line},{line}",
        lambda line: f"[{line}]",
        lambda line: f" {line}\t",
        lambda line: line.replace('"prediksi"', '"predi\\u006bsi"'),
        lambda line: '{"event": "other", "status": 404, "prediksi": 1, ' + line[1:],
        lambda line: line[:-1] + ', "status": "none", "prediksi": null}',
        lambda _: rng.choice([None, "", 'slow "prediksi" write', "{}"]),
    ]
    rows = []
    for log_id in range(1500):
        second = rng.randrange(7300)
        line = json.dumps(_make_log_record(rng, second))
        line = rng.choice(mutations)(line) if rng.random() < 0.12 else line
        service = rng.choices(["busy", "calm", "rare"], [80, 17, 3])[0]
        rows.append(
            row(
                "service_log",
                log_id,
                service,
                timestamp_at(second + rng.choice([0, 2, 300, 301, 90_000])),
                line,
            )
        )
    return [
        *rows,
        *rows[::9],
        *rows[:1] * 40,
        row("service_log", -1, "silent", timestamp_at(0), None),
    ]


def _make_metric_samples(rng: random.Random) -> list[dict]:
    stale_since = (START - datetime(1970, 1, 1)).total_seconds() - 86_400 + 900
    series = {
        ("up", ""): [0.0, 1.0],
        ("up", "labelled"): [0.0],
        ("model_siap", ""): [0.0, 1.0, None],
        ("model_version", ""): [0.0, 1.0, 2.0, 3.0, nan],
        ("drift_fitur_bergeser", ""): [0.0, 2.0, 3.0, inf],
        ("drift_terakhir_unix", ""): [0.0, stale_since, nan],
        ("model_reload_total", "gagal"): [0.0, 1.0, 4.5, None],
    }
    rows = []
    for instance, stable_probability in (
        ("steady", 0.999),
        ("flaky", 0.97),
        ("wild", 0.8),
    ):
        for (metric, outcome), readings in series.items():
            second, reading = rng.random(), readings[0]
            for _ in range(260):
                second += (
                    rng.choice([15, 15, 60, 120, 300])
                    if rng.random() < stable_probability
                    else 300.001
                )
                reading = (
                    reading
                    if rng.random() < stable_probability
                    else rng.choice(readings)
                )
                model = "unknown" if instance == "wild" and second > 9000 else "busy"
                rows.append(
                    row(
                        "metric_samples",
                        instance,
                        model,
                        metric,
                        outcome,
                        timestamp_at(second),
                        reading,
                    )
                )
    return [
        *rows,
        *rows[::11],
        row("metric_samples", "mute", "busy", "up", "", timestamp_at(5), nan),
    ]


def _runs(rng: random.Random) -> list[dict]:
    fields = list(CONTRACT_FIELDS)
    columns = list(MODEL_COLUMNS)
    documents = [
        None,
        "",
        "[1]",
        '{"hp_a": 1',
        '{"hp_a": null, "b": "None"}',
        '{"hp_a": 1, "hp_a": null}',
        "{}{}",
    ]
    documents += [
        '{"hp_a": false, "n": "7", "x": -1.5e-3, "o": {"hp_b": 1}, "l": [], "s": "\\u00e9\\n", "": true}'
    ] * 4
    return [
        {
            "run_id": run_id,
            "model_name": "any",
            "started_at": timestamp_at(run_id),
            "cv_rmse_log": rng.choice(
                [rng.uniform(0.1, 0.16)] * 6 + [0.15, 0.12936, None, nan]
            ),
            "cv_rmse_log_std": rng.choice([0.0, 0.01, 0.04, -0.01, None]),
            "holdout_rmse_log": rng.choice([0.1234567, 0.16, None]),
            "sample_price": rng.choice([1e5, 1e5, 1e5, 0.0, 1e8, None, inf]),
            "contract_hash": rng.choice(["one"] * 5 + ["two", None]),
            "contract_fields": rng.choice(
                [fields, fields, [*fields[::-1], None, fields[0]], ["é", "Z"], [], None]
            ),
            "model_columns": rng.choice(
                [columns, columns, [None], ["yr_sold", None], ["alley"], [], None]
            ),
            "params": rng.choice(documents),
            "metrics": rng.choice(documents),
        }
        for run_id in range(60)
    ]


def _make_registry_commands(rng: random.Random) -> list[dict]:
    rows = [
        {
            "command_id": command_id,
            "model_name": rng.choices(["busy", "calm", "rare"], [70, 27, 3])[0],
            "issued_at": timestamp_at(600 * rng.randrange(40)),
            "verb": rng.choice(
                ["register"] * 5 + ["set_champion", "rollback", "Register"]
            ),
            "run_id": rng.choice([*range(63), None]),
            "target_version": rng.choice([*range(-1, 25), None]),
            "forced": rng.choice([True, None] + [False] * 9),
        }
        for command_id in range(160)
    ]
    return [
        *rows,
        *rows[::7],
        row("registry_commands", -1, "bare", timestamp_at(0), "rollback"),
    ]


def _make_tuning_trials(rng: random.Random) -> list[dict]:
    trial_keys = [
        (study, stage, i)
        for study in range(5)
        for stage in ("baseline", "grid", "confirm")
        for i in range(5)
    ]
    return [
        row(
            "tuning_trials",
            -trial_id,
            *trial_key,
            rng.choice(["complete"] * 3 + ["pruned", "failed"]),
            rng.choice(
                [{name: rng.choice([0.0, 2.0, None, nan]) for name in TRIAL_SETTINGS}]
                * 5
                + [None]
            ),
            rng.choice([0.0, 0.12, 0.12, 0.13, 0.2, None, nan]),
            rng.choice([0.01, None]),
            rng.choice(
                [[0.1, 0.3], [0.3, 0.1], [0.2, None, nan, inf], [0.5], [nan], [], None]
            ),
        )
        for trial_id, trial_key in enumerate(trial_keys)
        if trial_key[:2] != (0, "baseline")
    ]


def _make_experiment_predictions(rng: random.Random) -> list[dict]:
    return [
        row(
            "experiment_predictions",
            experiment,
            scenario,
            learner,
            house_id,
            house_id % 4 if rng.random() < 0.95 else rng.choice([0, 9, -1]),
            rng.choice(
                [rng.uniform(2e4, 1.3e6)] * 8 + [100_000.0, -9.0, None, nan, -inf]
            ),
        )
        for experiment, scenarios, size in ((1, "AB", 150), (2, "C", 30), (3, "AE", 3))
        for scenario in scenarios
        for learner in ("boost", "leaf_boost", "raw_linear")
        for house_id in range(-3, size)
    ]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build all edge-case tables, each with its rows in random order."""
    rng = random.Random(seed)
    catalog = [
        ("pool_qc", "pool", "no pool"),
        ("pool_area", "pool", None),
        ("Fence", "yard", "x"),
    ]
    catalog.append(("alley", "it's", ""))
    tables = {
        "houses": _make_houses(rng),
        "listings": _make_listings(rng),
        "csv_lines": _make_csv_lines(),
        "predict_requests": _make_predict_requests(),
        "service_log": _make_service_log(rng),
        "metric_samples": _make_metric_samples(rng),
        "training_runs": _runs(rng),
        "registry_commands": _make_registry_commands(rng),
        "tuning_trials": _make_tuning_trials(rng),
        "experiment_predictions": _make_experiment_predictions(rng),
        "field_rules": field_rules(),
        "feature_catalog": [row("feature_catalog", *entry) for entry in catalog],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
