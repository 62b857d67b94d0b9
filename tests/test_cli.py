"""The command line runs a ready-made query over a folder of tables."""

from __future__ import annotations

import csv
import glob

from tillroll.__main__ import main


def test_cli_writes_a_query_as_csv(spark, data_dir, scratch):
    out = f"{scratch}/buckets"
    main(["date_period_buckets", f"{data_dir}/sf0.001", "--csv", out])
    rows = []
    for part in sorted(glob.glob(f"{out}/*.csv")):
        with open(part, newline="") as fh:
            rows += list(csv.DictReader(fh))
    assert len(rows) == 455
    assert {r["in_last_3m"] for r in rows} == {"true", "false"}
