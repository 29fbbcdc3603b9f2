"""Small synthetic test tables that exercise key collisions and other edge cases.

Keys come from small ranges, so joins are many-to-many. Timestamps fall on and around every window boundary
and inside a daylight-saving gap. Nullable columns are frequently null, and some rows are duplicated.
"""

import random
from datetime import datetime, timedelta

from loadledger.functions.terms import ALERT_SHORT_NAMES
from loadledger.repository.schema import REPOSITORY_COLUMNS

_BOUNDARY_TIMES = [
    datetime.fromisoformat(text)
    for text in (
        "2024-01-01 00:00",
        "2024-01-10 00:00",
        "2024-01-16 00:00",
        "2024-01-20 00:00",
        "2024-01-22 00:00",
        "2024-01-23 00:00",
        "2024-01-23 15:00",
        "2024-01-25 15:00",
        "2024-01-29 15:00",
        "2024-01-30 00:00",
        "2024-01-30 14:00",
        "2024-01-30 14:00",
        "2024-01-30 15:00",
        "2024-01-30 15:00",
        "2024-03-10 02:00",
    )
]
_OFFSET_MICROS = [
    0,
    0,
    1,
    -1,
    999,
    900_000,
    600_000_000,
    600_000_001,
    -600_000_000,
    1_800_000_000,
    -3_600_000_000,
]
_LENGTH_MICROS = [
    0,
    1,
    200_000,
    -1_500_000,
    1_000_000,
    61_000_500,
    600_000_000,
    3_600_000_000,
    9_000_000_000,
]
_USERS = [0, 1, 2, 2, 3, 3, 4, 5]
_TABLES = list(range(1, 13))
_NAMES = [
    "cargo",
    "cargo  ",
    " cargo",
    "NA",
    "Internal Worktable 1",
    "it's",
    "größe\t",
    "𝒳" * 100,
    "x" * 101,
    "",
]
_TEXTS = [
    "select 1",
    "select 1  ",
    "SELECT 1",
    "\tselect 1",
    "select 'a' -- 9:00 GMT+1\r\nfrom t gmt" + chr(0x2028) + "rest",
    'a|b,"c"\\n\\\\134\\',
    "\\N",
    "é" * 90 + "a",
    "é" * 90 + "b",
    "",
    " ",
    "2024_close",
    " -3.5x",
    "1e21",
    ".5",
    "7.",
    "1e-7",
    "-0",
]
_ALERTS = [
    *ALERT_SHORT_NAMES,
    "Missing query planner statistics :a:b",
    " Filter",
    "Other:x",
    ":",
    "",
]
_PLAN_NODES = [
    "Seq Scan on cargo",
    "  -> Seq Scan on cargo",
    "Nested Loop",
    "Nested Loop over Seq Scan on cargo",
    "nested loop",
    "Hash",
    "Sort",
    "note: missing statistics for a",
    " note: missing statistics for a ",
    "missing statistics 'quoted' " + "y" * 100,
    "missing statistics autoXhealth\ncheckX",
    "missing statistics auto_health_check",
]
_INFOS = [
    "Filter: (a = 1)",
    "Filter: (a = 1)  ",
    "Filter: (B_2 > 'x')",
    "Filter: ((é))",
    " Filter: (c)",
    "Order: a",
]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values):
        return self.random.choice(list(values))

    def maybe(self, values):
        return None if self.random.random() < 0.12 else self.pick(values)

    def query_id(self) -> int:
        return 7 if self.random.random() < 0.2 else self.pick(range(1, 70))

    def time(self) -> datetime:
        return self.pick(_BOUNDARY_TIMES) + timedelta(
            microseconds=self.pick(_OFFSET_MICROS)
        )

    def end(self, start: datetime):
        return self.maybe(
            [start + timedelta(microseconds=duration) for duration in _LENGTH_MICROS]
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        self.random.shuffle(rows)
        return rows

    def query(self, query_id: int) -> dict:
        start = self.time()
        return {
            "query_id": query_id,
            "userid": self.maybe(_USERS),
            "xid": 2**31 + self.pick(range(-20, 20)),
            "pid": self.pick(range(9)),
            "query_label": self.maybe(["etl", "etl ", "", "+1e3x", "\n 12abc"]),
            "db_name": self.maybe(["main", " main ", "Main"]),
            "querytxt": self.maybe(_TEXTS + ["select 1"] * 8),
            "starttime": start,
            "endtime": self.end(start),
            "aborted": self.maybe([0, 0, 0, 1]),
        }

    def stay(self) -> dict:
        start = self.time()
        return {
            "query_id": self.query_id(),
            "userid": self.maybe(_USERS),
            "service_class": self.maybe([3, 4, 5, 5, 6, 14]),
            "queue_start_time": start,
            "total_queue_time": self.maybe(
                [0, -5, 1, 999_999, 1_000_000, 2_500_000, 40_000_000]
            ),
            "exec_end_time": self.end(start),
        }

    def step(self, query_id: int, segment: int, slice_id: int, step: int) -> dict:
        start = self.time()
        return {
            "query_id": query_id,
            "userid": self.maybe([0, 1, 2, 2, 2, 2]),
            "slice": slice_id,
            "segment": segment,
            "step": step,
            "kind": self.pick(["scan", "scan", "dist", "bcast", "other"]),
            "step_label": self.maybe(
                ["hash  tbl=1", "sort", "aggr", " hash", "HASH", "save"]
            ),
            "tbl": self.maybe(
                [1 + query_id % 3 * 4 + offset for offset in (0, 0, 1, 2)] + [99]
            ),
            "perm_table_name": self.maybe(_NAMES),
            "row_count": self.maybe([0, 1, 7, 7, 1_000, 3_000_000_000]),
            "packets": self.maybe([0, 1, 500_000, 1_000_000, -700_000]),
            "is_diskbased": self.maybe("ttf"),
            "starttime": self.maybe([start]),
            "endtime": self.end(start),
        }

    def alert(self) -> dict:
        return {
            "query_id": self.query_id(),
            "userid": self.maybe(_USERS),
            "slice": self.maybe([0, 1, 64, 900]),
            "segment": self.maybe([0, 1]),
            "event_text": self.maybe(_ALERTS),
            "solution": self.maybe([" Analyse ", "Analyse", "don't " + "z" * 70]),
            "event_time": self.time(),
        }

    def plan_node(self, query_id: int, nodeid: int, parentid: int) -> dict:
        return {
            "query_id": query_id,
            "userid": self.maybe([1, 2, 2, 2]),
            "nodeid": nodeid,
            "parentid": parentid,
            "plannode": self.maybe(_PLAN_NODES),
            "info": self.maybe(_INFOS),
        }

    def plan_step(self) -> dict:
        return {
            "query_id": self.query_id(),
            "userid": self.maybe([1, 2, 2, 2]),
            "nodeid": self.pick(range(6)),
            "segment": self.pick([0, 1]),
            "step": self.pick(range(5)),
            "est_rows": self.maybe([-1, 0, 10, 2**62]),
            "est_width": self.maybe([0, 8, 400]),
            "totalcost": self.maybe([-1.0, 0.0, 12.5, float("inf"), float("nan")]),
        }

    def vacuum(self) -> dict:
        return {
            "xid": 2**31 + self.pick(range(-22, 22)),
            "table_id": self.pick([1, 2, 5, 5, 6, 99]),
            "table_name": self.maybe(_NAMES),
            "status": self.pick(
                ["Started", "Finished", "Finished", "Finished", "Skipped"]
            ),
            "elapsed_time": self.maybe([*_LENGTH_MICROS, 400_000_000_000]),
            "eventtime": self.time(),
        }

    def session(self) -> dict:
        return {
            "pid": self.pick([1002, *range(40)]),
            "kind": self.pick(["statement", "lock", "lock", "lock"]),
            "userid": self.maybe(_USERS),
            "starttime": self.time(),
            "status": self.maybe(
                ["Running", "Running   ", " Running", "running", "Done"]
            ),
            "xid": self.maybe(range(2**31 + 15, 2**31 + 22)),
            "lockable_object_type": self.maybe(["transactionid", "relation"]),
            "relation_id": self.maybe(range(45)),
            "is_granted": self.maybe([True, False]),
        }

    def table(self, table_id: int) -> dict:
        return {
            "table_id": table_id,
            "schema_name": self.pick(["core", "données"]),
            "table_name": self.pick(_NAMES),
            "size_mb": self.maybe([0, 5, 70]),
            "diststyle": self.maybe(["EVEN", "ALL", "KEY(a)", "AUTO(ALL)"]),
            "sortkey1": self.maybe(["a", "B_2", ""]),
            "encoded": self.maybe(["Y", "N", "Y, AUTO"]),
        }

    def archived(self, row_id: int) -> dict:
        values_by_type = {
            "bigint": [0, 1, 2, 3],
            "int": [0, 1],
            "double": [0.0, 0.1, 1e-9, 2.5e17],
            "string": _TEXTS + _NAMES,
            "timestamp_ntz": [self.time()],
        }
        metric_family = self.pick(
            [
                "current",
                "lasthour",
                "wlm",
                "wlm",
                "skew",
                "longest",
                "filters",
                "alerted",
                "vacuum",
            ]
        )
        fill_rate = 0.9 if metric_family == "skew" else 0.5
        row = {
            name: self.pick(values_by_type[dtype])
            for name, dtype in REPOSITORY_COLUMNS.items()
            if self.random.random() < (fill_rate if metric_family in name else 0.01)
        }
        return row | {
            "id": row_id * 3,
            "guid": f"set-{self.pick(range(60))}",
            "ts": self.time().replace(microsecond=0),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate a full set of tables, deterministically for a given seed."""
    gen = _RowGenerator(seed)
    step_keys = {
        (gen.query_id(), gen.pick([0, 1]), gen.pick([0, 1, 64]), gen.pick(range(5)))
        for _ in range(1500)
    }
    tree_edges = [
        (query, node, gen.pick(range(max(node - 2, 0), node)))
        for query in range(1, 70)
        for node in range(1, 9)
    ]
    random_edges = [
        (gen.pick(range(1, 20)), gen.pick(range(10)), gen.pick(range(11)))
        for _ in range(60)
    ]
    blocks = {
        (gen.pick([1, 1, 1, 2, 3, 4, 5, 99]), gen.pick(range(4)), gen.pick(range(9)))
        for _ in range(120)
    }
    logs = {
        "query_log": [gen.query(query_id) for query_id in range(3, 400)],
        "queue_log": [gen.stay() for _ in range(400)],
        "step_log": [gen.step(*key) for key in sorted(step_keys)],
        "alert_log": [gen.alert() for _ in range(400)],
        "explain_log": [gen.plan_node(*edge) for edge in tree_edges + random_edges],
        "plan_step_log": [gen.plan_step() for _ in range(700)],
        "vacuum_log": [gen.vacuum() for _ in range(120)],
        "live_state": [gen.session() for _ in range(200)],
    }
    queues = [
        (4, "system"),
        (5, "first"),
        (6, "twice"),
        (6, "again"),
        (None, "nameless"),
    ]
    return {name: gen.with_copies(rows) for name, rows in logs.items()} | {
        "table_info": [gen.table(table_id) for table_id in _TABLES],
        "block_list": [
            {"tbl": tbl, "slice": slice_id, "col": 0, "blocknum": block}
            for tbl, slice_id, block in sorted(blocks)
        ],
        "cluster_config": [
            {"kind": "queue", "service_class": queue, "queue_name": name}
            for queue, name in queues
        ]
        + [
            {"kind": "slice", "slice": slice_id, "service_class": 14}
            for slice_id in (0, 1, 2, 3, 4, 5, None)
        ],
        "metric_archive": [gen.archived(row_id) for row_id in range(1, 600)],
    }
