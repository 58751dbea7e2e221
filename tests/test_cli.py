import os
import tempfile

from hirescope.__main__ import main


def test_jobs_from_the_command_line(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = tempfile.mkdtemp(prefix="hirescope-cli-")
    bronze, silver, gold = (os.path.join(out, n) for n in ("bronze", "silver", "gold"))
    loaded = main(["ingest", "--pages", os.path.join(data, "search_pages.parquet"),
                   "--watchlist", os.path.join(data, "watch_employers.parquet"),
                   "--bronze", bronze])
    assert loaded["written"] and loaded["loaded"] > 0
    refined = main(["refine", "--bronze", bronze, "--silver", silver])
    assert refined["loaded"] > 0 and sum(refined["domains"].values()) == refined["loaded"]
    main(["refine", "--bronze", bronze, "--silver", silver])
    # A rerun may pick up NULL-id rows loaded after the mark, never a stored id.
    ids = spark.read.parquet(silver).where("job_id IS NOT NULL")
    assert ids.count() == ids.select("job_id").distinct().count()
    published = main(["publish", "--silver", silver, "--gold", gold])
    assert published["rows"] == spark.read.parquet(gold).count()
    # Silver holds every usable id by now; the rows without an id count as one posting.
    assert main(["repair", "--late", bronze, "--silver", silver])["appended"] <= 1
    ids = spark.read.parquet(silver).where("job_id IS NOT NULL")
    assert ids.count() == ids.select("job_id").distinct().count()


def test_tables_and_cycles_from_the_command_line(spark, tmp_path):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert main(["setup", "--root", str(tmp_path)])["rows"] == {"bronze": 0, "silver": 0, "gold": 0}
    store = [part for name in ("bronze", "silver", "gold") for part in (f"--{name}", str(tmp_path / name))]
    cycles = ["cycles", "--pages", f"{data}/search_pages.parquet", "--watchlist", f"{data}/watch_employers.parquet",
              "--run-log", str(tmp_path / "log"), *store]
    runs = main(cycles)["runs"]
    assert runs and sum(r["loaded"] for r in runs) == spark.read.parquet(str(tmp_path / "bronze")).count()
    assert main(cycles)["runs"] == runs
    domains = main(["reprocess", *store])["domains"]
    assert sum(domains.values()) == spark.read.parquet(str(tmp_path / "silver")).count()
    assert main(["setup", "--root", str(tmp_path), "--reset"])["rows"] == {"bronze": 0, "silver": 0, "gold": 0}
