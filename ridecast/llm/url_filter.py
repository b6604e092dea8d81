"""Point-in-time filtering of captured URLs against blocklists and allowlists, using only DataFrame functions.

A list is a changelog of entries with ``pattern``, ``action``, ``effective_at`` and an optional ``expires_at``,
evaluated as of each URL's fetch time. A pattern is a domain, which also matches its subdomains, with an optional
path, which matches everything under it. The action is ``block``, ``allow`` or ``remove``, which delists the pattern.

URLs and patterns are compared without scheme, credentials, port, query or fragment. Hosts are lowercased, and
paths are percent-decoded and normalized to remove empty, ``.`` and ``..`` segments. Timestamps are ``timestamp_ntz``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    lower,
    regexp_extract,
    replace,
    rtrim,
    sequence,
    size,
    split,
    struct,
    substring_index,
    try_url_decode,
    when,
)

from ridecast.functions.columns import evaluate_once, quoted
from ridecast.llm.frames import MaterializedTable, attach, materialize_with_stats
from ridecast.skew.running import next_value, with_running
from ridecast.sources.scratch import materialize

# In ascending precedence, for breaking ties between entries with the same pattern and timestamp.
_ACTIONS = ["remove", "allow", "block"]
# Group 1 is the host or bracketed IPv6 address. Group 2 is the path.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/:?#\s]*)[^/?#]*([^?#]*)"
_RESULT_COLUMNS = ("blocked", "pattern", "listed_from", "listed_until")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return validity intervals: ``pattern``, ``action``, ``listed_from`` and ``listed_until`` (null if open-ended).

    An entry is valid from its effective time until it expires or the pattern's next entry takes effect (exclusive).
    Entries missing a host, an effective time or a known action are ignored. Timestamp ties are broken by action
    (block, then allow, then remove) and then by latest expiry.
    """
    expires_at = col("expires_at") if "expires_at" in entries.columns else lit(None)
    parsed = entries.select(
        "action",
        col("effective_at").cast("timestamp_ntz").alias("listed_from"),
        expires_at.cast("timestamp_ntz").alias("expires_at"),
        _parse_host_and_path("pattern"),
    )
    action_priority = array_position(lit(_ACTIONS), col("action"))
    precedence = struct(action_priority, isnull("expires_at"), "expires_at", "action")
    changes = (
        parsed.filter(
            col("action").isin(_ACTIONS)
            & expr("listed_from IS NOT NULL AND size(labels) > 0")
        )
        .groupBy(
            _build_pattern(col("labels"), col("segments")).alias("pattern"),
            "listed_from",
        )
        .agg(F.max(precedence).alias("entry"))
    )
    return (
        with_running(
            changes,
            ["pattern"],
            ["listed_from"],
            {"replaced_at": next_value(col("listed_from"))},
        )
        .selectExpr(
            "pattern",
            "entry.action",
            "listed_from",
            "least(entry.expires_at, replaced_at) AS listed_until",
        )
        .filter(
            "action <> 'remove' AND (listed_until IS NULL OR listed_until > listed_from)"
        )
    )


def with_blocklist_status(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add blocklist status columns based on ``url`` and ``fetched_at``, replacing any columns with the same names.

    ``blocked`` is never null. ``pattern``, ``listed_from`` and ``listed_until`` describe the most specific match
    active at fetch time: longest host, then longest path. If nothing matches, or the URL or fetch time is null,
    they are null and the capture is not blocked. Duplicate rows are preserved.
    """
    host = substring_index("pattern", "/", 1)
    intervals = materialize_with_stats(
        build_validity_intervals(entries),
        n_labels=F.max(size(split(host, r"\."))),
        n_segments=F.max(size(split("pattern", "/")) - 1),
    )
    passthrough_cols = [
        quoted(name) for name in captures.columns if name.lower() not in _RESULT_COLUMNS
    ]
    fetches = captures.select(
        "url",
        col("fetched_at").cast("timestamp_ntz"),
        struct(*passthrough_cols).alias("capture"),
    )
    candidates = _explode_candidate_patterns(
        fetches.select("url", "fetched_at").distinct(), **intervals.totals
    )
    best_matches = (
        _join_intervals_as_of(materialize(candidates), intervals)
        .groupBy("url", "fetched_at")
        .agg(
            F.max(
                struct("n_labels", "n_segments", "action", *_RESULT_COLUMNS[1:])
            ).alias("entry")
        )
    )
    blocked = col("entry.action").eqNullSafe("block").alias("blocked")
    joined = attach(
        fetches, materialize_with_stats(best_matches), ["url", "fetched_at"]
    )
    return joined.select(
        "capture.*", blocked, *[f"entry.{name}" for name in _RESULT_COLUMNS[1:]]
    )


def _parse_host_and_path(url_col: str) -> Column:
    host = lower(regexp_extract(url_col, _URL_PATTERN, 1))
    path = rtrim(regexp_extract(url_col, _URL_PATTERN, 2))
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    segments = array_remove(array_remove(split(decoded, "/"), ""), ".")

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(acc, segment))

    resolved = when(
        array_contains(segments, ".."),
        aggregate(segments, array().cast("array<string>"), resolve_segment),
    )
    return evaluate_once(
        labels=array_remove(split(host, r"\."), ""),
        segments=resolved.otherwise(segments),
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _explode_candidate_patterns(
    fetches: DataFrame, n_labels: int | None, n_segments: int | None
) -> DataFrame:
    """Explode each fetch into the patterns that could match it, up to the list's maximum label and segment counts."""
    host_suffix = expr("slice(labels, -n_labels, n_labels)")
    path_prefix = expr("slice(segments, 1, n_segments)")
    return (
        fetches.dropna()
        .select("*", _parse_host_and_path("url"))
        .filter("size(labels) > 0")
        .withColumn(
            "n_labels",
            explode(sequence(lit(1), least(size("labels"), lit(n_labels or 1)))),
        )
        .withColumn(
            "n_segments",
            explode(sequence(lit(0), least(size("segments"), lit(n_segments or 0)))),
        )
        .withColumn("pattern", _build_pattern(host_suffix, path_prefix))
        .drop("labels", "segments")
    )


def _join_intervals_as_of(
    candidates: DataFrame, intervals: MaterializedTable
) -> DataFrame:
    """As-of join each candidate pattern to the validity interval that contains its fetch time.

    Each pattern's history is split into as many equal-width time bins as it has intervals, and the bin (``period``)
    is part of the join key. A fetch of a frequently listed host is then compared with about two intervals, not all.
    """
    pattern_stats = materialize_with_stats(
        intervals.rows.groupBy("pattern").agg(
            F.min("listed_from").alias("first_listed"),
            count("*").alias("n_periods"),
            expr("bigint(max(listed_from) - min(listed_from)) DIV count(*) + 1").alias(
                "period_seconds"
            ),
        )
    )

    def period_index(timestamp_col: str) -> Column:
        return expr(
            f"least(bigint({timestamp_col} - first_listed) DIV period_seconds, n_periods - 1)"
        )

    binned_intervals = attach(
        intervals.rows, pattern_stats, ["pattern"], "inner"
    ).select(
        *intervals.rows.columns,
        explode(
            sequence(period_index("listed_from"), period_index("listed_until"))
        ).alias("period"),
    )
    binned_candidates = attach(
        candidates, pattern_stats, ["pattern"], "inner"
    ).withColumn("period", period_index("fetched_at"))
    return attach(
        binned_candidates,
        materialize_with_stats(binned_intervals),
        ["pattern", "period"],
        "inner",
    ).filter(
        "fetched_at >= listed_from AND (listed_until IS NULL OR fetched_at < listed_until)"
    )
