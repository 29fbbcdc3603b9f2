"""Compute interval overlap statistics without materializing the overlapping pairs.

Intervals are half-open, `[start, end)`, with integer endpoints and positive length. Both inputs scale with
the workload, so the number of pairs grows quadratically. A sweep line with running totals avoids this.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from loadledger.operators.combine import union_by_name
from loadledger.operators.joins import distinct_semi_join, lookup_join
from loadledger.operators.ordered import with_max_before, with_sums_before

# `prefilter_spans` buckets the timeline into cells, each about 18 minutes wide for microsecond values.
# Cell ids wrap around after about seven weeks, which caps the number of cells for even the longest probe.
_CELL_BITS = 30
_CELLS = 4_096
_ANY_CELL = -1


def prefilter_spans(spans: DataFrame, probes: DataFrame, key: str) -> DataFrame:
    """Cheaply select the distinct spans that may overlap a probe with the same `key`.

    The result has no false negatives and few false positives. A single-cell span is kept if a probe
    intersects that cell, and a multi-cell span is kept if its key has any probe.
    """
    first = f"shiftright(start, {_CELL_BITS})"
    last = f"shiftright(end, {_CELL_BITS})"
    cell_ids = f"transform(sequence({first}, least({last}, {first} + {_CELLS - 1})), cell -> pmod(cell, {_CELLS}))"
    probe_cells = probes.selectExpr(
        key, f"explode(array_append({cell_ids}, {_ANY_CELL}L)) AS cell"
    )
    span_cell = expr(f"if({first} = {last}, pmod({first}, {_CELLS}), {_ANY_CELL})")
    return distinct_semi_join(spans.withColumn("cell", span_cell), probe_cells).drop(
        "cell"
    )


def measure_overlaps(
    probes: DataFrame, spans: DataFrame, key: str, owner: str
) -> DataFrame:
    """Aggregate the overlapping `spans` with the same `key` for each distinct probe.

    Returns the probe's `key`, `start` and `end`, the number of overlapping `spans`, their distinct `owners`
    count and the total overlap length, `shared`. The `spans` input counts duplicate intervals in `copies`.
    Both inputs are read several times, so materialize them first if they are expensive to compute.
    """
    probe_keys = [key, "start", "end"]
    # An owner overlaps a probe if its overall extent does, unless the probe lies within a gap between its spans.
    extents = spans.groupBy(key, owner).agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    containing_gaps = _join_containing_gaps(
        probes, _find_gaps(spans, key, owner), key, most_pauses=spans.count()
    )
    owner_corrections = containing_gaps.selectExpr(*probe_keys, "-pauses AS owners")
    return (
        union_by_name([_sweep(probes, spans, extents, key), owner_corrections])
        .groupBy(*probe_keys)
        .agg(*(F.sum(name).alias(name) for name in ("spans", "owners", "shared")))
    )


def _sweep(
    probes: DataFrame, spans: DataFrame, extents: DataFrame, key: str
) -> DataFrame:
    """Return two rows per probe, one for each endpoint, that sum to its overlap statistics.

    The overlap count is the number of intervals opened before the probe ends, minus those closed by its start.
    The overlap length is the cumulative covered time at the probe's end, minus that at its start.
    """

    def explode_endpoints(intervals: DataFrame, *columns: str) -> DataFrame:
        endpoints = intervals.selectExpr(
            "*", "stack(2, start, true, end, false) AS (at, opens)"
        )
        return endpoints.selectExpr(key, "at", *columns)

    count_cols = [
        "spans_opened",
        "spans_closed",
        "owners_opened",
        "owners_closed",
        "probed",
    ]
    events = [
        explode_endpoints(
            spans,
            "if(opens, copies, 0) AS spans_opened",
            "if(opens, 0, copies) AS spans_closed",
        ),
        explode_endpoints(
            extents, "int(opens) AS owners_opened", "int(NOT opens) AS owners_closed"
        ),
        explode_endpoints(probes, "1 AS probed"),
    ]
    event_counts = (
        union_by_name(events)
        .groupBy(key, "at")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
        .withColumn(
            "moments", expr("CAST(at AS decimal(18)) * (spans_opened - spans_closed)")
        )
    )
    running_totals = with_sums_before(
        event_counts, [key], "at", [*count_cols, "moments"]
    ).filter("probed > 0")
    covered_time = "CAST(at AS decimal(18)) * (spans_opened_before - spans_closed_before) - moments_before"
    return (
        explode_endpoints(probes, "start", "end", "opens")
        .join(running_totals, [key, "at"])
        .selectExpr(
            key,
            "start",
            "end",
            "if(opens, -spans_closed_before - spans_closed, spans_opened_before) AS spans",
            "if(opens, -owners_closed_before - owners_closed, owners_opened_before) AS owners",
            f"if(opens, -({covered_time}), {covered_time}) AS shared",
        )
    )


def _find_gaps(spans: DataFrame, key: str, owner: str) -> DataFrame:
    """Find the gaps between each owner's spans that are not covered by any of that owner's spans."""
    spans_by_start = spans.groupBy(key, owner, "start").agg(F.max("end").alias("end"))
    return (
        with_max_before(spans_by_start, [key, owner], "start", "end")
        .filter("end_before < start")
        .groupBy(
            key, col("end_before").alias("pause_start"), col("start").alias("pause_end")
        )
        .agg(count("*").alias("pauses"))
    )


def _join_containing_gaps(
    probes: DataFrame, gaps: DataFrame, key: str, most_pauses: int
) -> DataFrame:
    """Join each probe to the gaps that fully contain it.

    Each gap is indexed in a grid whose cell size is the next power of 16 above its length, so it intersects at
    most two cells. A probe looks up the cell containing its start, and only in grids for gaps at least as long
    as the probe. Gaps in a skewed cell are distributed across several tasks.
    """
    gap_cells = gaps.withColumn(
        "grid", expr("length(hex(pause_end - pause_start))")
    ).withColumn(
        "cell",
        expr(
            "explode(sequence(shiftright(pause_start, 4 * grid), shiftright(pause_end, 4 * grid)))"
        ),
    )
    probe_cells = probes.withColumn(
        "grid", expr("explode(sequence(length(hex(end - start)), 15))")
    ).withColumn("cell", expr("shiftright(start, 4 * grid)"))
    candidates = lookup_join(
        gap_cells, probe_cells, [key, "grid", "cell"], row_count=2 * most_pauses
    )
    return candidates.filter("pause_start <= start AND end <= pause_end")
