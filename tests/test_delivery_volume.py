"""Test the write and shuffle volumes of loading and auditing file deliveries. All files are synthetic."""

from pathlib import Path

import pytest
from stayflow.plans.warehouse import Warehouse
from tests.comparison import rows_of
from tests.test_data_volume import measured

pytestmark = pytest.mark.usefixtures("nothing_fits_broadcast")


def write_hosts_delivery(folder: Path, host_ids: range) -> str:
    """Create a folder containing one hosts CSV with null dates and a malformed last line. Return the folder path."""
    folder.mkdir()
    (folder / "hosts.csv").write_text(
        "".join(
            ["header\n", *(f"{host_id},Ana,,,,\n" for host_id in host_ids), "damage\n"]
        )
    )
    return str(folder)


def test_incremental_load_does_not_rewrite_or_shuffle_previously_loaded_lines(
    spark, setting, tmp_path
):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    folders = [
        write_hosts_delivery(tmp_path / "a", range(5000)),
        write_hosts_delivery(tmp_path / "b", range(5000, 5500)),
    ]
    warehouse.load_folders(folders[:1])
    setting("spark.sql.files.maxPartitionBytes", "4000")
    with measured(spark) as metrics:
        staged = warehouse.load_folders(folders)
    assert staged["hosts"].count() == 5500
    assert sorted(
        rows_of(warehouse.files["hosts"].quarantine.read().select("line_no"))
    ) == [(502,), (5002,)]
    assert metrics["written"] < 1100 and metrics["rows"] < 700
