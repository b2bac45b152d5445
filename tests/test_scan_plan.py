"""The plan of the next scan round, against SQL over the inventory that the job left."""

from __future__ import annotations

import glob

import pytest

from compare import rows_of_duck, rows_of_spark
from conftest import data_root, duck
from hostlens.plans import coverage as cv
from hostlens.plans.web import WEB_RESULTS_CLEANING_SQL

PLAN_SQL = f"""
SELECT 'ports' AS phase, address, NULL AS port, NULL AS url FROM ({cv.PORT_BACKLOG_SQL})
UNION SELECT 'windows', h.address, s.port, NULL FROM services s JOIN hosts h ON h.id = s.host_id
  WHERE s.port IN (137, 139, 445) AND s.info = ''
UNION SELECT 'banners', address, unnest(ports), NULL FROM ({cv.BANNER_BACKLOG_PORTS_SQL})
UNION SELECT 'web', address, port, NULL FROM ({cv.WEB_PROBE_GAPS_SQL})
UNION SELECT 'directories', NULL, NULL, url FROM ({WEB_RESULTS_CLEANING_SQL}) WHERE phase = 1 AND response_code = 404
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_plan_lists_every_open_task_once(spark, folder, tmp_path):
    folder = str(data_root() / folder)
    got = rows_of_spark(cv.next_scan_plan(spark, folder, str(tmp_path)))
    con = duck(folder)
    for name in ("hosts", "services"):
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM '{tmp_path}/inventory-*/{name}.parquet/*.parquet'")
    assert got == rows_of_duck(con, PLAN_SQL)
    assert {row[0] for row in got} >= {"ports", "banners", "directories"}
    assert len(glob.glob(f"{tmp_path}/targets-*/phase=*")) == len({row[0] for row in got})
