"""Batch and streaming parsing of the JSON service log: (log_id, service, received_at, line)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthmark.columns import (
    CONTRACT_NUMERIC,
    CONTRACT_TEXT,
    PRODUCTION_CLIENT,
    SERVED_PRICE,
)
from hearthmark.functions.documents import json_members, with_json_fields
from hearthmark.functions.scalars import finite_or_null, time_bucket_start
from hearthmark.functions.sql import comma_join, with_columns, is_in, text, text_array
from hearthmark.operators.scan import scan, with_row_number
from hearthmark.operators.skew import spread, estimate_task_count
from hearthmark.session import materialize
from hearthmark.sources.deliveries import LINE_BLOCK

# Event names emitted by the services.
PREDICTION = "prediksi"
HTTP_REQUEST = "http_request"
REJECTION = "request_ditolak"
MODEL_SWITCH = "model_reload_sukses"
FAILED_SWITCH = "model_reload_gagal"
NO_MODEL = "model_tidak_ada"

# JSON keys that the library reads, with their types. Records may contain additional keys.
LOG_KEYS = {
    **dict.fromkeys(
        ("ts", "level", "logger", "event", "request_id", "klien"), "string"
    ),
    **dict.fromkeys((*CONTRACT_NUMERIC, SERVED_PRICE, "latency_ms"), "double"),
    **dict.fromkeys(CONTRACT_TEXT, "string"),
    **{"method": "string", "path": "string", "status": "int", "durasi_ms": "double"},
    **{"field": "array<string>", "dari": "string", "ke": "string"},
}

# Legacy services do not log a client, so treat null as production to preserve their history.
IS_PRODUCTION = f"(klien IS NULL OR klien = '{PRODUCTION_CLIENT}')"

LINES_PER_TASK = 200_000

_TIME_FORM = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def estimate_log_task_count(log_df: DataFrame, lines: int | None = None) -> int:
    """Estimate the shuffle task count for log lines or derived rows. Counts ``log_df`` if ``lines`` is omitted."""
    return estimate_task_count(
        log_df.sparkSession, log_df.count() if lines is None else lines, LINES_PER_TASK
    )


def parse_lines(log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_object`` and a typed column for each key. Missing, mistyped or malformed values become null."""
    field_types = {key: LOG_KEYS[key] for key in keys}
    cleanup_exprs = {
        key: finite_or_null(key)
        for key, data_type in field_types.items()
        if data_type == "double"
    }
    if "ts" in field_types:
        cleanup_exprs["ts"] = (
            f"if(ts RLIKE {text(_TIME_FORM)}, try_cast(ts AS TIMESTAMP_NTZ), NULL)"
        )
    parsed_df = with_json_fields(log_df, "line", field_types)
    return with_columns(parsed_df, **cleanup_exprs) if cleanup_exprs else parsed_df


def extract_unknown_keys(line: str) -> str:
    """Return SQL that collects the fields not listed in ``LOG_KEYS`` into a map of key to JSON string."""
    known_keys = text_array(LOG_KEYS)
    unknown_fields = f"map_filter({json_members(line)}, (name, member) -> NOT array_contains({known_keys}, name))"
    serialized_fields = (
        f"transform_values({unknown_fields}, (name, member) -> to_json(member))"
    )
    return f"if(array_size(array_except(json_object_keys({line}), {known_keys})) = 0, map(), {serialized_fields})"


def select_event_lines(
    log_df: DataFrame,
    events: Sequence[str],
    columns: Sequence[str],
    where: str = "true",
    uses: Sequence[str] = (),
) -> DataFrame:
    """Select ``log_id`` and ``columns`` for the given events, keeping duplicates and skipping malformed lines.

    ``uses`` lists additional keys needed only by the ``where`` predicate.
    """
    # A matching line must contain the event name or a Unicode escape, so this prefilter avoids parsing most lines.
    prefilter = " OR ".join(
        f"contains(line, {text(substring)})" for substring in (*events, "\\u")
    )
    keys = dict.fromkeys(key for key in ("event", *columns, *uses) if key in LOG_KEYS)
    parsed_df = parse_lines(spread(log_df.where(prefilter)), list(keys))
    return parsed_df.where(f"{is_in('event', events)} AND ({where})").selectExpr(
        *dict.fromkeys(["log_id", *columns])
    )


def records(
    log_df: DataFrame,
    events: Sequence[str],
    columns: Sequence[str],
    where: str = "true",
    uses: Sequence[str] = (),
) -> DataFrame:
    """Select events as :func:`select_event_lines` does, and deduplicate batch input.

    Streaming input keeps its duplicates and includes ``received_at``, so the runner can deduplicate without a state store.
    """
    if log_df.isStreaming:
        return select_event_lines(
            log_df, events, [*columns, "received_at"], where, uses
        )
    return (
        select_event_lines(log_df, events, columns, where, uses)
        .repartition(estimate_log_task_count(log_df), "log_id")
        .distinct()
    )


def predictions(
    log_df: DataFrame, columns: Sequence[str], *, all_clients: bool = False
) -> DataFrame:
    """Return served predictions. Test traffic is excluded by default: it repeats a few houses and looks like drift."""
    return records(
        log_df,
        [PREDICTION],
        columns,
        "true" if all_clients else IS_PRODUCTION,
        uses=["klien"],
    )


def log_from_files(lines: DataFrame) -> DataFrame:
    """Build the service log from numbered file lines, using each file's parent directory as the service name.

    Files have no ingestion timestamps, so ``received_at`` is the running maximum of ``ts`` within each file.
    """
    timestamped_df = parse_lines(
        with_row_number(lines, [], ["file_path", "line_no"], "log_id"), ["ts"]
    )
    running_max_df = scan(
        materialize(timestamped_df),
        ["file_path"],
        ["line_no"],
        block=LINE_BLOCK,
        before={"so_far": ("max", "ts")},
    )
    return running_max_df.selectExpr(
        "log_id",
        "split_part(file_path, '/', -2) AS service",
        f"coalesce(greatest(ts, so_far), {time_bucket_start('0', 1)}) AS received_at",
        "line",
    )


def format_log_line(
    moment: str, event: str, fields: Sequence[str], level: str = "INFO"
) -> str:
    """Return SQL for a JSON line in the service log format. ``fields`` are column names or ``expression AS key``."""
    timestamp_field = f"replace(left(string({moment}), 19), ' ', 'T') AS ts"
    standard_fields = [
        timestamp_field,
        f"{text(level)} AS level",
        "'hearthmark' AS logger",
        f"{text(event)} AS event",
    ]
    return f"to_json(struct({comma_join([*standard_fields, *fields])}))"
