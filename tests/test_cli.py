"""End-to-end CLI tests, from loading CSV files to querying a mart."""

from pathlib import Path

import pytest

from orderloom.cli import main
from orderloom.sources.database import URL_CONF_KEY, Database
from orderloom.tables import SELLERS, TABLES
from tests.support import header, settings

RECORDS = {
    "customers": "c,u,01151,town,AA",
    "orders": "o,c,delivered,"
    + ",".join(f"2024-01-0{day} 00:00:00" for day in range(1, 6)),
    "order_items": "o,1,p,s,,58.90,1.10",
    "products": "p,,,,,,,,",
    "sellers": "s,1,port,BB",
}


def write_delivery(folder: Path, **overrides: str) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        record = (RECORDS | overrides).get(name, "")
        (folder / f"{name}.csv").write_text(f"{header(name)}\n{record}")
    return str(folder)


def test_setup_load_build_and_query(spark, warehouse, tmp_path, capsys):
    inbox = write_delivery(tmp_path / "inbox")
    location = warehouse.location
    output_path = str(tmp_path / "output")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_checkpoints = set(checkpoint_dir.iterdir())

    assert main(["setup", location, "--buckets", "2"]) == 0
    assert main(["load", inbox, location]) == 0
    assert main(["build", location, "--snapshot"]) == 0
    for mart in ("revenue_per_seller", "revenue_per_seller_snapshot"):
        assert main(["sql", location, f"SELECT city, total_revenue FROM {mart}"]) == 0
        assert "|PORT|58.90" in capsys.readouterr().out
    assert main(["run", "revenue_rollup", location, "--output", output_path]) == 0
    assert spark.read.parquet(output_path).count() == 4

    write_delivery(tmp_path / "inbox", sellers="s,1,port,TOO LONG")
    assert main(["load", inbox, location]) == 1
    capsys.readouterr()
    assert main(["history", location]) == 0
    assert "long_state: 1" in capsys.readouterr().out
    assert set(checkpoint_dir.iterdir()) == initial_checkpoints


def test_load_skips_loaded_batch_and_rejects_mixed_inbox(warehouse, tmp_path, capsys):
    inbox = tmp_path / "inbox"
    write_delivery(inbox / "batch_1")
    for _ in range(2):
        assert main(["load", str(inbox), warehouse.location]) == 0
    assert "no new delivery" in capsys.readouterr().out
    assert main(["erase", warehouse.location, "--before", "2024-02-01"]) == 0
    assert warehouse.read("order_items").isEmpty()
    with pytest.raises(SystemExit, match="loose CSV files beside numbered"):
        main(["load", write_delivery(inbox), warehouse.location])


def test_reload_and_build_from_text(warehouse, tmp_path, capsys):
    assert main(["reload", write_delivery(tmp_path / "inbox"), warehouse.location]) == 0
    assert main(["build", warehouse.location]) == 0
    assert main(["sql", warehouse.location, "SELECT zip_code FROM stg_customers"]) == 0
    assert "|01151" in capsys.readouterr().out


def test_sync_loads_configured_database_and_warehouse_mirror(
    spark, warehouse, tmp_path
):
    argv = ["sync", write_delivery(tmp_path / "inbox"), warehouse.location]
    with pytest.raises(SystemExit, match=URL_CONF_KEY):
        main(argv)
    database = Database.embedded(spark)
    with settings(spark, {URL_CONF_KEY: database.url}):
        assert main(argv) == 0
    assert database.read(SELLERS).collect() == [("s", 1, "port", "BB")]
    assert warehouse.read("sellers").collect() == [("s", 1, "port", "BB")]


def test_jobs_are_listed_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    job_descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"revenue_per_seller", "stream_csv_ingest", "customer_segments"} <= set(
        job_descriptions
    )


@pytest.mark.parametrize(
    "call",
    [
        ["run", "no_such_job", "in"],
        ["run", "payment_mix", "in", "--warehouse", "w"],
        ["run", "stream_daily_orders", "in", "--every", "1 minute"],
    ],
)
def test_invalid_arguments_exit_with_status_2(call):
    with pytest.raises(SystemExit, match="2"):
        main(call)
