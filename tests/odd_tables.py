"""Small synthetic input tables that consist mostly of edge cases.

Values are drawn from small pools, so ties, names differing only in case or padding, orphaned foreign keys
and cycles are common. The data is skewed: one package, one run and one task each account for a large
share of their table.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59),
    datetime(2023, 12, 3, 23, 55),
    datetime(2024, 1, 10, 2),
    datetime(2024, 1, 16, 23, 55),
    datetime(2024, 1, 27, 23, 55),
    datetime(2024, 1, 31, 10, 55),
    datetime(2024, 1, 31, 23, 55),
    datetime(2024, 3, 10, 1, 55),
]
OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 1e-6, 59.999999, 60, 299, 300, 300.000001, 600, 4000)
]
DATABASES = {
    1: "sys_core",
    4: "SYS_AGENT ",
    5: "Finance",
    6: "Odd]Name",
    7: "Zásoby",
    8: "finance ",
    9: "Billing",
}
TABLES = ["c", "b_c", "Käse", "we]ird.[x", "it's", "n" * 128, "x" * 125 + " y"]
SCHEMAS = ["dbo", "a", "a_b", "Stage"]
COLUMNS = [
    "Id",
    "Name",
    "a b",
    "Šíře",
    "k1",
    "k2",
    "k3",
    "CreateETLDate",
    "CreateETLKey",
]
TYPES = [
    "int",
    "decimal",
    "numeric",
    "datetime2",
    "char",
    "varchar",
    "nchar",
    "nvarchar",
    "money",
    "Int",
    "YesNo",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    runs = _generate_executions(rng)
    catalog = _generate_catalog(rng)
    requests = _generate_requests(rng, catalog)
    return {
        "executions": runs,
        "event_messages": _generate_messages(rng, runs, requests),
        **catalog,
        "load_requests": requests,
        "ledger_lines": _generate_ledger_lines(rng),
        "account_extracts": _generate_extracts(rng),
        "load_tasks": _generate_tasks(rng, runs),
    }


def _vary_case_and_padding(rng: Random, name: str) -> str:
    return rng.choice([name, name, name.upper(), name.lower(), name + " "])


def _random_timestamp(rng: Random) -> datetime:
    return rng.choice(BASE_TIMESTAMPS) + rng.choice(OFFSETS)


def _maybe_null(rng: Random, value, null_probability: float = 0.1):
    return None if rng.random() < null_probability else value


def _generate_executions(rng: Random) -> list[dict]:
    projects = ["Billing", " Billing", "pq", "Čas", "b😀", "ba"]
    packages = [
        "Masterpackage",
        "MASTERPACKAGE_daily.dtsx",
        "x_d😀\n\\%.",
        "Old_Masterpackage",
        "xxdaily.x",
        "",
    ]
    rows = []
    for execution_id in rng.sample(range(-20, 900), 500):
        names = [
            rng.choice(["Prod", "Test"]),
            rng.choice(projects),
            rng.choice(packages),
        ]
        if rng.random() < 0.4:
            names = ["Prod", "Billing", "Masterpackage"]
        start = _random_timestamp(rng)
        rows.append(
            {
                "execution_id": execution_id,
                "folder_name": _vary_case_and_padding(rng, names[0]),
                "project_name": _vary_case_and_padding(rng, names[1]),
                "package_name": _vary_case_and_padding(rng, names[2]),
                "status": rng.choice([*range(11), None, *[4] * 6, *[7] * 10]),
                "start_time": _maybe_null(rng, start),
                "end_time": _maybe_null(
                    rng, start + rng.choice([1, 1, 1, -1]) * rng.choice(OFFSETS)
                ),
                "server_name": rng.choice(["one", "two", None]),
            }
        )
    return rows


def _generate_messages(
    rng: Random, runs: list[dict], requests: list[dict]
) -> list[dict]:
    def quote_target_name(request: dict) -> str:
        parts = (request[f"target_{part}"] for part in ("database", "schema", "object"))
        return ".".join("[" + part.replace("]", "]]") + "]" for part in parts)

    target_names = [quote_target_name(request) for request in rng.sample(requests, 10)]

    def generate_text() -> str | None:
        count = rng.choice(["0", "5", "10", "011", "9" * 18, "9" * 19, "４", "-1"])
        texts = [
            None,
            "",
            "".join(rng.choices("[[]]].'a1 \n ", k=rng.randrange(12))),
            f"Lock on {rng.choice(target_names)} after {count} s\r\n  at 'x'",
            f"Wrote {count} rows to {rng.choice(['[a].[B]', '[A].[b]', '[a].[b]', 'x.', ''])}.",
            f"Wrote {count} rows to [a].[b].",
            f"Wrote 7 rows to {quote_target_name(rng.choice(requests))}.",
            "[a].[b].[].[d]].e].[f].[open",
        ]
        text = rng.choice(texts)
        return text and rng.choice(["", "", "\t ", "\xa0"]) + text + rng.choice(
            ["", "", " \r\n", "\f\n"]
        )

    events = [
        "OnError",
        "OnError",
        "OnPreExecute",
        "OnPostExecute",
        "OnInformation",
        "OnWarning",
        "onerror",
        None,
    ]
    skewed_run_id = next(run["execution_id"] for run in runs if run["status"] == 4)
    rows = [
        {
            "event_message_id": message_id,
            "operation_id": (
                skewed_run_id if rng.random() < 0.35 else rng.randrange(-20, 920)
            ),
            "event_name": rng.choice(events),
            "message_time": _random_timestamp(rng),
            "message": generate_text(),
            "message_source_name": rng.choice(["Load", "Load", "Load", "load", None]),
        }
        for message_id in rng.sample(range(-100, 9000), 3000)
    ]
    for row in rows[::25]:
        row["event_name"] = row["event_name"] and "OnTaskFailed"
    rows[0] |= {
        "event_name": "OnError",
        "message": "[" + "]]x" * 30_000 + "]" + ".[a]" * 50 + " " * 30_000 + ".",
    }
    return rows


def _generate_catalog(rng: Random) -> dict[str, list[dict]]:
    tables = {
        f"cat_{name}": []
        for name in (
            "schemas",
            "types",
            "objects",
            "columns",
            "indexes",
            "index_columns",
        )
    }
    states = {8: rng.choice([0, 6]), 9: None}
    tables["cat_databases"] = [
        {"database_id": entry_id, "name": name, "state": states.get(entry_id, 0)}
        for entry_id, name in {**DATABASES, 10: "Empty"}.items()
    ]
    for database_id in [*DATABASES, 99]:
        database_key = {"database_id": database_id}
        for entry_id, name in enumerate(rng.sample([*SCHEMAS, "DBO "], 5)):
            tables["cat_schemas"].append(
                database_key | {"schema_id": entry_id, "name": name}
            )
        for entry_id, name in enumerate(rng.sample(TYPES, len(TYPES))):
            tables["cat_types"].append(
                database_key | {"user_type_id": entry_id, "name": name}
            )
        for object_id in range(70):
            _add_catalog_object(rng, tables, database_key | {"object_id": object_id})
    _add_ledger_metadata(tables)
    return tables


def _add_ledger_metadata(tables: dict[str, list[dict]]) -> None:
    columns = {
        "journal_id": "bigint",
        "line_no": "int",
        "account_code": "varchar",
        "amount": "numeric",
        "currency": "nvarchar",
        "fx_rate": "float",
        "posted_on": "date",
        "entered_at": "datetime2",
        "is_reversal": "bit",
        "memo": "ntext",
        "row_version": "timestamp",
    }
    ids = {"database_id": 5, "object_id": 500, "schema_id": 50, "index_id": 3}
    attrs = {"max_length": 12, "precision": 19, "scale": 4, "is_nullable": True}
    tables["cat_schemas"].append(ids | {"name": "GL "})
    tables["cat_objects"].append(ids | {"name": "Ledger_Lines", "type": "U"})
    tables["cat_indexes"].append(ids | {"is_primary_key": True})
    for ordinal, (name, type_name) in enumerate(columns.items(), 1):
        tables["cat_types"].append(
            ids | {"user_type_id": 100 + ordinal, "name": type_name}
        )
        tables["cat_columns"].append(
            ids
            | attrs
            | {"column_id": ordinal, "name": name, "user_type_id": 100 + ordinal}
        )
    tables["cat_index_columns"] += [
        ids | {"column_id": ordinal, "key_ordinal": ordinal} for ordinal in (1, 2)
    ]


def _add_catalog_object(rng: Random, tables: dict[str, list[dict]], ids: dict) -> None:
    object_type = rng.choice(["U", "U", "U", "V", "P", "PK", "u"])
    name = rng.choice(
        [rng.choice(TABLES), f"{rng.choice(SCHEMAS)}_{rng.choice(TABLES)}"[:128]]
    )
    prefix = {"P": "FullLoad_", "PK": rng.choice(["PK_", "PK_Stage_"])}.get(
        object_type, ""
    )
    if rng.random() < 0.95:
        attrs = {
            "schema_id": rng.randrange(6),
            "name": _vary_case_and_padding(rng, prefix + name),
            "type": object_type,
        }
        tables["cat_objects"].append(ids | attrs)
    column_names = rng.sample(COLUMNS, rng.randrange(10)) + rng.choices(
        COLUMNS, k=rng.randrange(2)
    )
    for column_id, column in zip(
        rng.sample(range(1, 13), len(column_names)), column_names
    ):
        tables["cat_columns"].append(
            {
                **ids,
                "column_id": column_id,
                "name": _vary_case_and_padding(rng, column),
                "user_type_id": rng.randrange(len(TYPES) + 2),
                "max_length": rng.choice([-1, -3, 1, 7, 100]),
                "precision": rng.choice([0, 18]),
                "scale": rng.choice([0, 3]),
                "collation_name": rng.choice([None, "Plain"]),
                "is_nullable": rng.random() < 0.7,
            }
        )
    for index_id in rng.sample(range(1, 5), rng.randrange(4)):
        if rng.random() < 0.9:
            tables["cat_indexes"].append(
                ids | {"index_id": index_id, "is_primary_key": rng.random() < 0.5}
            )
        for column_id in rng.sample(range(1, 13), 3):
            index_column = {
                "index_id": index_id,
                "column_id": column_id,
                "key_ordinal": rng.randrange(3),
            }
            tables["cat_index_columns"].append(ids | index_column)


def _generate_requests(rng: Random, catalog: dict[str, list[dict]]) -> list[dict]:
    schemas = {
        (row["database_id"], row["schema_id"]): row["name"]
        for row in catalog["cat_schemas"]
    }
    existing_objects = [
        [
            DATABASES[row["database_id"]],
            schemas.get((row["database_id"], row["schema_id"]), "dbo"),
            row["name"],
        ]
        for row in catalog["cat_objects"]
        if row["database_id"] in DATABASES and row["type"] in ("U", "V")
    ]

    def generate_column_list() -> str | None:
        names = rng.choices([*COLUMNS, "", "gone"], k=rng.choice([0, 1, 2, 9, 9, 9]))
        items = [_vary_case_and_padding(rng, name) for name in names]
        text = rng.choice([",", " ,\r\n\t"]).join(items) + rng.choice(
            ["", "", ",", ",\r\n", ",,", " ,"]
        )
        return _maybe_null(rng, text)

    def generate_name_fields(prefix: str, node_id: int | None) -> dict:
        names = [
            rng.choice([*DATABASES.values(), "Nowhere"]),
            rng.choice(SCHEMAS),
            rng.choice(TABLES),
        ]
        if rng.random() < 0.6:
            names = rng.choice(existing_objects)
        if node_id is not None:
            names = ["Mart", "dbo", f"step_{node_id}"]
        parts = ("database", "schema", "object")
        return {
            f"{prefix}_{part}": _vary_case_and_padding(rng, name)
            for part, name in zip(parts, names)
        }

    chain_edges = [(node_id, node_id + 1) for node_id in range(60)]
    shortcut_edges = [tuple(sorted(rng.sample(range(60), 2))) for _ in range(6)]
    cycle_edges = [(58, 55), (70, 71), (71, 70), (71, 72), (80, 80)]
    rows = []
    for request_id, (source, target) in enumerate(
        [*[(None, None)] * 160, *chain_edges, *shortcut_edges, *cycle_edges]
    ):
        row = {
            "request_id": request_id,
            "kind": rng.choice(
                ["mirror", "mirror", "mirror", "load", "load", "Mirror"]
            ),
            "requested_at": _maybe_null(rng, _random_timestamp(rng)),
            "source_server": rng.choice([None, "link]1", ""]),
            **generate_name_fields("source", source),
            **generate_name_fields("target", target),
            **{
                f"{name}_columns": generate_column_list()
                for name in ("source", "target", "key")
            },
            "key_prefix": rng.choice([None, None, "", "PK", "_", " ", "K_\n"]),
            "key_suffix": rng.choice([None, None, "", "v1", "_v1", " "]),
            "force_nullability": rng.choice([None, True, False]),
        }
        rows.append(row | {"source_database": _maybe_null(rng, row["source_database"])})
    return rows + rng.sample(rows, 20)


def _generate_tasks(rng: Random, runs: list[dict]) -> list[dict]:
    return [
        {
            "request_id": rng.randrange(240),
            **{
                name: _vary_case_and_padding(rng, run[name])
                for name in ("folder_name", "project_name", "package_name")
            },
            "task_name": rng.choice(["Load", "Load", "load", "Load "]),
        }
        for run in rng.choices(runs, k=400)
    ]


def _generate_ledger_lines(rng: Random) -> list[dict]:
    keys = [(7, line) for line in range(120)] + [
        (journal, -1) for journal in range(-90, 90)
    ]
    amounts = [
        "0.005",
        "-0.005",
        "1.0049",
        "999999999999999.9999",
        "-999999999999999.9949",
        "0",
    ]
    rows = []
    for index, (journal_id, line_no) in enumerate(rng.sample(keys, len(keys))):
        values = {
            "account_code": rng.choice(["a", "A", "a ", ""]),
            "amount": Decimal(rng.choice(amounts)),
            "currency": "EUR",
            "fx_rate": rng.choice([0.0, 1.5, 1e300]),
            "posted_on": rng.choice(
                [date(2024, 1, 1), date(1753, 1, 1), date(9999, 12, 31)]
            ),
            "entered_at": _random_timestamp(rng),
            "is_reversal": rng.random() < 0.3,
            "memo": rng.choice(["", " x\r\n", "商会"]),
        }
        nullable_values = {
            name: _maybe_null(rng, value) for name, value in values.items()
        }
        rows.append(
            {
                "journal_id": journal_id,
                "line_no": line_no,
                "row_version": index.to_bytes(8),
                **nullable_values,
            }
        )
    return rows


def _generate_extracts(rng: Random) -> list[dict]:
    valid_values = {
        "holder_name": ["Ann", "Ann", "", "😀" * 40],
        "region_code": [None, None, "", "ÖST", "ab  "],
        "branch_no": ["7", "7", " +007 ", "-2147483648"],
        "balance": ["1", "1", "-0.005", " 9999999999.994"],
        "opened_on": [None, None, "0001-01-01", " 2024-02-29"],
    }
    invalid_values = {
        "account_code": [None, "x" * 13, "a"],
        "holder_name": [None, "x" * 40 + " "],
        "region_code": ["abcd "],
        "branch_no": ["", "2147483648", "1.0", "\t1", "1\n", "４２", "1e2"],
        "balance": ["", ".5", "5.", "9999999999.995", "NaN", "9" * 50],
        "opened_on": [
            "0000-01-01",
            "2023-02-29",
            "2024-1-1",
            "2024",
            "2024-01-01 00:00",
        ],
    }
    codes = ["a", "A", "a ", " a", "", "é", "x" * 12, *map(str, range(25))]
    accounts = {
        code: {name: pool[0] for name, pool in valid_values.items()} for code in codes
    }
    rows = []
    for day in (1, 2, 4, 9, 10, 12):
        extract = []
        for code in rng.sample(codes, 28):
            name = rng.choice(list(valid_values))
            accounts[code][name] = rng.choice(valid_values[name])
            extract.append(
                {
                    "extract_date": date(2024, 1, day),
                    "account_code": code,
                    **accounts[code],
                }
            )
        if day in (1, 4, 12):
            extract += [
                rng.choice(extract[:8]) | {name: value}
                for name, pool in invalid_values.items()
                for value in pool
            ]
            extract += [extract[0]] * 20
        rows += extract
    return rng.sample(rows, len(rows))
