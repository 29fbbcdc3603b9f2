import random

from loadledger.metrics import hourly
from loadledger.operators.ticks import OneTick
from loadledger.plans.ingest import QueryLogStore
from loadledger.settings import DEFAULT_TICK
from loadledger.sources.delimited import MALFORMED_LINE, read_delimited, write_delimited
from loadledger.sources.logs import ParquetLogs
from tests.support import assert_same_rows, at, make_df, collect_records


def verdict(row: dict) -> str:
    if row["userid"] is None:
        return "no_user"
    if row["endtime"] is None:
        return "no_end"
    return "ends_before_start" if row["endtime"] < row["starttime"] else "accepted"


def test_delimited_text_round_trips_every_value(spark, tmp_path):
    schema = dict(
        n="bigint",
        text="string",
        x="double",
        t="timestamp_ntz",
        flag="boolean",
        line="string",
    )
    tokens = [*"\\\\nNt", "134", *"\n\r\t\0\b\f\v \"'𝒳", chr(0x2028)]
    rng = random.Random(3)
    rows = [
        {
            "n": rng.choice([None, 0, -(2**63), 2**63 - 1]),
            "text": "".join(rng.choices(tokens, k=rng.randrange(7))),
            "x": rng.choice([None, 5e-324, 1e308, float("inf"), rng.random()]),
            "t": rng.choice(
                [None, at("2024-03-10 02:30:00.000001"), at("1969-12-31 23:59:59.5")]
            ),
            "flag": rng.choice([None, True, False]),
            "line": rng.choice([None, "", "\\N"]),
        }
        for _ in range(3000)
    ]
    write_delimited(make_df(spark, schema, rows), str(tmp_path / "text"))
    parsed_rows = collect_records(read_delimited(spark, str(tmp_path / "text"), schema))
    assert sorted(map(repr, parsed_rows)) == sorted(
        repr(row | {MALFORMED_LINE: None}) for row in rows
    )


def test_overlapping_batches_are_deduplicated(spark, awkward_dir, tmp_path):
    log_df = ParquetLogs(spark, awkward_dir)["query_log"]
    write_delimited(log_df.filter("query_id < 300"), str(tmp_path / "first"))
    write_delimited(log_df.filter("query_id > 100"), str(tmp_path / "second"))
    store = QueryLogStore(spark, str(tmp_path / "store"))

    ingested_counts = [
        sum(store.ingest(str(tmp_path / name)).values())
        for name in ("first", "second", "first")
    ]

    assert ingested_counts == [297, 100, 0]
    assert_same_rows(
        store.verdicts(),
        [row | {"verdict": verdict(row)} for row in collect_records(log_df.distinct())],
    )
    valid_df = log_df.distinct().filter("userid IS NOT NULL AND endtime >= starttime")
    assert_same_rows(
        *(
            hourly.query_runtime(df, OneTick(DEFAULT_TICK))
            for df in (store.queries(), valid_df)
        )
    )


def test_malformed_line_is_quarantined_and_does_not_block_its_query(spark, tmp_path):
    # Synthetic malformed lines.
    valid_line = (
        "7\t2\t1\t1\tetl\tmain\tselect 1\t2024-01-01 00:00:00\t2024-01-01 00:00:01\t0"
    )
    malformed_lines = [
        valid_line.replace("\t2\t", "\ttwo\t"),
        valid_line + "\textra",
        "noise",
        "",
    ]
    (tmp_path / "broken").write_text(
        "\n".join(malformed_lines + malformed_lines) + "\n"
    )
    (tmp_path / "sound").write_text(valid_line + "\r\n")
    store = QueryLogStore(spark, str(tmp_path / "store"))

    ingested_counts = [
        store.ingest(str(tmp_path / name)) for name in ("broken", "broken", "sound")
    ]

    assert ingested_counts == [{"malformed": 4}, {}, {"accepted": 1}]
    assert sorted(
        row[MALFORMED_LINE] for row in collect_records(store.quarantine())
    ) == sorted(malformed_lines)
