"""The command line runs a full reload into a store and writes a report from it."""

import os

from salesdock.__main__ import main


def test_reload_then_report(spark, data_dir, workdir, capsys):
    store = os.path.join(workdir, "store")
    main(["reload", "--source", os.path.join(data_dir, "sf0.001"), "--store", store])
    counts = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(counts) >= {"Customers", "OrderDetails", "DW_FactSales"} and int(counts["DW_FactSales"]) > 0
    out = os.path.join(workdir, "share")
    main(["report", "category_share", "--store", store, "--out", out])
    shares = spark.read.parquet(out).collect()
    assert shares and abs(sum(float(r.PorcentajeDelTotal) for r in shares) - 100) < 0.001
