from reelmetrics.sources.feeds import FEED_COLUMNS, read_csv_export

# Made up: cells that a careless reader would change.
CELLS = [' padded ', 'a,b', 'say "hi"', 'two\nlines', 'back\\slash', 'Animé', "\ttab", 'cr\r\nlf', '"', '#x']


def test_lines_keep_their_text_and_get_numbers_in_file_order(spark, tmp_path):
    columns = FEED_COLUMNS["users_raw"]
    rows = [(f"U{i}", CELLS[i % len(CELLS)], CELLS[(i * 3 + 1) % len(CELLS)], None if i % 7 == 0 else "TV") for i in range(60)]
    for files, folder in [(1, "one"), (5, "many")]:
        lines = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], ["i", *columns]).repartitionByRange(files, "i")
        lines.sortWithinPartitions("i").drop("i").write.options(
            header=True, quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(str(tmp_path / folder))
        got = read_csv_export(spark, str(tmp_path / folder), columns).collect()
        assert [tuple(r)[:4] for r in sorted(got, key=lambda r: r.line_no)] == rows
        assert sorted(r.line_no for r in got) == list(range(1, 61))


def test_many_tasks_share_a_large_file_without_line_breaks(spark, tmp_path):
    lines = ["user_id,plan"] + [f"U{k},p" for k in range(5000)]
    (tmp_path / "a").mkdir()
    for name in ("1.csv", "2.csv"):
        (tmp_path / "a" / name).write_text("\n".join(lines) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = read_csv_export(spark, str(tmp_path / "a"), ["user_id"], line_breaks=False)
        assert spark.read.option("header", True).csv(str(tmp_path / "a")).rdd.getNumPartitions() > 4
        assert [r.user_id for r in found.orderBy("line_no").collect()] == [f"U{k}" for k in range(5000)] * 2
        assert found.agg({"line_no": "max"}).first()[0] == 10_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_given_line_numbers_are_kept(spark, tmp_path):
    spark.createDataFrame([("7", "U1", "Free"), ("3", "U2", "Free")], ["line_no", "user_id", "plan"]).write.csv(str(tmp_path / "n"), header=True)
    got = read_csv_export(spark, str(tmp_path / "n"), ["user_id"]).collect()
    assert sorted(map(tuple, got)) == [("U1", 7), ("U2", 3)]
