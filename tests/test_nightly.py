"""Tests for running stored loaders by name, refreshing a warehouse and provisioning tables from requests."""

from datetime import datetime

import pytest

from loadwarden import loading
from loadwarden.errors import DefinitionError, TableOwnershipConflict
from loadwarden.loading.nightly import LOAD_LOG
from loadwarden.plans.estate import Estate
from loadwarden.sources.servers import FolderServer
from loadwarden.warehouse import Address, Loader, TableName, Warehouse
from tests.builders import at, catalog, make_load_request, requests
from tests.support import assert_same_rows

NAME = TableName("gl", "Lines")
MONDAY = datetime(2024, 1, 29)
TUESDAY = datetime(2024, 1, 30)


@pytest.fixture
def servers(spark, tmp_path):
    """Provide one server with two databases that share a table name but contain different rows."""
    for database, row_count in {"Finance": 3, "Archive": 9}.items():
        spark.range(row_count).selectExpr("id", "'here' AS place").write.parquet(
            f"{tmp_path}/{database}/gl/Lines"
        )
    return {"Link": FolderServer(f"{tmp_path}/{{database}}/{{schema}}/{{table}}")}


def set_up_loads(warehouse, **sources) -> None:
    for name, source in sources.items():
        loader = (
            source if isinstance(source, Loader) else Loader(TableName("DBO", source))
        )
        loading.set_up_load(
            warehouse, TableName("dbo", name), "id bigint", loader, "id", execute=True
        )


def test_failed_load_skips_only_downstream_tables(warehouse, servers):
    failing_loader = Loader(
        warehouse.identifier(TableName("dbo", "first")), "id % 2", "id"
    )
    set_up_loads(
        warehouse, last="behind", behind="broken", broken=failing_loader, beside="first"
    )
    set_up_loads(warehouse, first=Loader(Address("link", "Finance", *NAME)))
    outcomes = {
        row.table_name: row
        for row in loading.refresh_warehouse(warehouse, MONDAY, servers).collect()
    }
    expected = {
        "first": "loaded",
        "beside": "loaded",
        "broken": "failed",
        "behind": "skipped",
        "last": "skipped",
    }
    assert {name: row.outcome for name, row in outcomes.items()} == expected
    assert (
        "repeated key" in outcomes["broken"].cause
        and warehouse.read(TableName("dbo", "beside")).count() == 3
    )
    loading.refresh_warehouse(warehouse, TUESDAY)
    assert_same_rows(
        warehouse.read(LOAD_LOG)
        .filter("outcome = 'skipped'")
        .groupBy("run_no")
        .count(),
        [(1, 2), (2, 4)],
    )


def test_dependency_cycle_is_rejected_before_any_table_is_loaded(warehouse, servers):
    set_up_loads(
        warehouse,
        first=Loader(Address("link", "Finance", *NAME)),
        one="other",
        other="one",
    )
    with pytest.raises(DefinitionError, match="cycle"):
        loading.refresh_warehouse(warehouse, MONDAY, servers)
    assert not any(table.was_loaded for table in warehouse.tables())


def test_executed_requests_create_tables_readable_and_loadable_by_name(
    spark, warehouse, servers
):
    columns = "*id bigint; !place geography -1; PLACE int; createetlkey bigint"
    snapshot = catalog(
        spark,
        {
            "Finance.gl.Lines": columns,
            "Archive.gl.Lines": "id int",
            "Archive.gl_Lines.x": "",
        },
    )
    first_request = make_load_request(
        9,
        "mirror",
        "link.Finance.gl.Lines",
        "DW .gl.Lines",
        requested_at=at(1),
        force_nullability=False,
    )
    mirror_requests = [
        first_request,
        make_load_request(1, "mirror", "link.Archive.gl.Lines", "dw.gl.Lines"),
    ]
    mirror_requests.append(make_load_request(2, "mirror", "nowhere.a.b", "dw.a.b"))
    common_fields = 9, "id,place,createetldate,createetlkey", "id"
    expected = [
        ("dw", "gl", "lines", *common_fields, None, None, "stage", "gl_lines"),
        ("dw", "stage", "gl_lines", *common_fields, "link", "finance", "gl", "lines"),
    ]
    estate = Estate(warehouse)
    assert_same_rows(
        estate.set_up_mirrors(requests(spark, *mirror_requests), snapshot), expected
    )
    assert warehouse.tables() == [] and not estate.database("dw").exists(NAME)
    assert_same_rows(
        estate.set_up_mirrors(
            requests(spark, *mirror_requests), snapshot, execute=True
        ),
        expected,
    )
    next_requests_df = requests(
        spark,
        *mirror_requests[1:],
        make_load_request(3, "mirror", "link.Archive.gl.Lines", "mart.gl.Lines"),
    )
    assert {
        row.request_id
        for row in estate.set_up_mirrors(
            next_requests_df, snapshot, execute=True
        ).collect()
    } == {3}

    database = Estate(
        Warehouse(spark.newSession(), warehouse.root, warehouse.name)
    ).database("Dw")
    assert database.read(NAME).count() == 0
    place_column = database.describe(NAME).spec.columns[1]
    assert (place_column.source_type, place_column.required) == ("geography", True)
    for loader_name in ("Stage.FullLoad_gl_Lines", "gl.FullLoad_Lines"):
        loading.run_loader(database, loader_name, MONDAY, servers)
    assert_same_rows(
        database.read(NAME), [(i, "here", MONDAY, 20240129) for i in range(3)]
    )
    loading.refresh_warehouse(estate.database("mart"), MONDAY, servers)
    assert estate.database("mart").read(NAME).count() == 9


def test_loader_rejects_staging_table_owned_by_another_source(spark, warehouse):
    requests_df = requests(
        spark,
        make_load_request(1, "mirror", "d.a_b.c", "dw.a_b.c"),
        make_load_request(2, "mirror", "d.a.b_c", "dw.a.b_c"),
    )
    estate = Estate(warehouse)
    estate.set_up_mirrors(
        requests_df,
        catalog(spark, {"d.a_b.c": "id int", "d.a.b_c": "id int"}),
        execute=True,
    )
    with pytest.raises(TableOwnershipConflict):
        loading.run_loader(estate.database("dw"), "a.FullLoad_b_c")
