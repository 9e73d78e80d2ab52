"""Crawl CSV files, written by the tests with made-up posts."""

import datetime as dt

import pytest

from ebbtide.jobs import panel

TIME = dt.datetime(2020, 5, 4, 10, 30, 0, 123456)


@pytest.fixture
def save(tmp_path):
    """Write one crawl file as it is, without changing its line ends."""
    def run(name, text):
        path = tmp_path / "crawl" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        return str(tmp_path)
    return run


def posts(spark, folder, *columns):
    return sorted((tuple(r) for r in panel.ingest_crawl_csv(spark, folder).select(*columns).collect()), key=repr)


def test_columns_go_by_name(spark, save):
    save("b1/One.csv", 'id,created_utc,community,score\nt1,2020-05-04 10:30:00.123456,"A, b",5\n')
    folder = save("b2/Two.csv", 'score,extra,created_utc,id\n-7,x,unknown,t2\n,y,2020-05-04T12:30:00.123456+02:00,t3\n')
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = posts(spark, folder, "id", panel.F.unix_micros("created_utc"), "community", "score", "body", "source_file")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    micros = int(TIME.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + 123456
    assert got == [("t1", micros, "A, b", 5, None, "crawl/b1/One.csv"),
                   ("t2", None, "Two", -7, None, "crawl/b2/Two.csv"),
                   ("t3", micros, "Two", None, None, "crawl/b2/Two.csv")]


def test_texts_keep_every_character(spark, save):
    texts = [' outer spaces ', 'a "quoted" word', '"', '""', 'line\nbreak', 'windows\r\nbreak', 'old\rbreak', '\n',
             'NA', 'null', '', 'comma, comma', 'back\\slash\\', "tab\tand 中文 \U0001f600", '# not a comment']
    rows = "".join('t{},2020-01-01,"{}"\n'.format(i, t.replace('"', '""')) for i, t in enumerate(texts))
    folder = save("b/x.csv", "id,created_utc,body\n" + rows + "none,2020-01-01,\n")
    assert dict(posts(spark, folder, "id", "body")) == {**{f"t{i}": t for i, t in enumerate(texts)}, "none": None}


def test_odd_paths_and_files(spark, save):
    names = ["a b (1).csv", "plus+and%20.csv", "[x]{y}.csv", "é中.csv", "crawl.csv"]
    for name in names:
        folder = save(f"b/{name}", "id,created_utc\nt,2020-01-01\n")
    save("b/tracked_communities_list.csv", "community\nA\n")
    save("b/no_id.csv", "created_utc,score\n2020-01-01,1\n2020-01-01,2\n")
    save("b/header_only.csv", "created_utc,id,num_comments,score,upvote_ratio,is_nsfw,title")
    save("b/empty.csv", "")  # holds nothing, so it is no crawl file
    assert posts(spark, folder, "source_file", "community") == sorted((f"crawl/b/{n}", n[:-4]) for n in names)
    report = {r.file_path[8:]: (r.row_count, r.status, r.missing, r.monthly_usable, r.text_column)
              for r in panel.crawl_csv_report(spark, folder).collect()}
    assert report == {
        **{n: (1, "accepted", [], False, None) for n in names},
        "no_id.csv": (2, "rejected", ["id"], False, None),
        "header_only.csv": (0, "accepted", [], True, "title")}


def test_repeated_rows_stay_and_new_files_count(spark, save):
    row = "t,2020-01-01,12.0,true\n"
    folder = save("b/x.csv", "id,created_utc,num_comments,is_bot\n" + row * 3)
    assert posts(spark, folder, "id", "num_comments", "is_bot") == [("t", 12, True)] * 3
    save("b/y.csv", "id,created_utc\nu,2020-01-01\n")
    assert len(posts(spark, folder, "id")) == 4


def test_panel_of_imported_files(spark, save, tmp_path):
    header = "id,created_utc,community,is_bot,num_comments,score,upvote_ratio,is_nsfw,num_awards,num_crossposts,subscribers"
    folder = save("b/x.csv", header + "\nt,2020-05-04,A,false,3,4,0.5,false,0,0,10\nu,2020-05-05,A,true,3,4,0.5,false,0,0,10\n")
    root = str(tmp_path / "snapshot")
    panel.import_crawl_csv(spark, folder, root)
    rows = panel.weekly_panel(spark, root).collect()
    assert [(r.community, str(r.year_week), r.post_count, r.total_comments) for r in rows] == [("A", "2020-05-04", 1, 3)]


def test_files_are_listed_without_a_driver_call_for_each(spark, save, monkeypatch):
    for i in range(20):
        folder = save(f"b{i}/x.csv", f"id,created_utc\nt{i},2020-01-01\n")
    calls = []
    client = type(spark.sparkContext._gateway._gateway_client)
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda self, *a, **k: calls.append(a) or send(self, *a, **k))

    def calls_of_snapshot():
        calls.clear()
        panel.snap(spark, folder)
        return sum(not a[0].startswith("m\n") for a in calls)  # but those that let go of objects

    before = calls_of_snapshot()
    for i in range(20, 60):
        save(f"b{i}/x.csv", f"id,created_utc\nt{i},2020-01-01\n")
    assert calls_of_snapshot() < before + 40
