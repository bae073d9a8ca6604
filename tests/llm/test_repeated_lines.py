from collections import defaultdict

from fleetlens.llm.repeated_lines import drop_bitmaps, drop_repeated_lines

WHITE_SPACE = " \t\n\v\f\r"
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def brute_force(rows, min_docs, keep_first=False):
    places = defaultdict(list)
    for doc, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        for at, line in enumerate((text or "").split("\n")):
            places[line.strip(WHITE_SPACE).translate(UPPER)].append((doc, text, at))
    dropped = set()
    for key, found in places.items():
        if key and len({p[:2] for p in found}) >= min_docs:
            dropped.update(found[1:] if keep_first else found)
    expected = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for at, line in enumerate(lines) if (doc, text, at) not in dropped]
        expected.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return expected


def odd_rows():
    rows = [(i, f"own {i}\n MENU\t\nÄ é\r\n{'shared' if i % 2 else 'Shared '}\n\nmenu\nend {i % 7}") for i in range(30)]
    rows += [(100, None), (101, ""), (102, "\n"), (103, "menu"), (104, "\n".join(["menu", "x"] * 500)), (None, "menu\nnull id")]
    rows += [(1, rows[1][1]), (2, "menu\nanother text of a known id"), (105, "ä é"), (106, "İ menu\nmenu \nmenu")]
    return rows


def test_lines_go_as_by_brute_force(spark):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for min_docs, keep_first in ((4, False), (10, False), (31, False), (4, True)):
        got = drop_repeated_lines(docs, min_docs=min_docs, keep_first=keep_first).collect()
        assert sorted(map(tuple, got), key=repr) == sorted(brute_force(rows, min_docs, keep_first), key=repr)


def test_bitmaps_hold_only_changes(spark):
    docs = spark.createDataFrame([(i, "a\nb\nown%d\nc\n\nd" % i) for i in range(3)], "doc_id long, text string")
    assert {(tuple(r.edges), r.n_dropped) for r in drop_bitmaps(docs, min_docs=3).collect()} == {((0, 2, 3, 4, 5, 6), 4)}


def test_other_columns_stay_and_empty_tables_work(spark):
    docs = spark.createDataFrame([(1, "a", 5, "x", 2)], "line int, text string, n_lines int, version string, doc int")
    out = drop_repeated_lines(docs, id="line", min_docs=1)
    assert out.columns == ["line", "text", "n_lines", "version", "doc", "n_dropped"]
    assert tuple(out.first()) == (1, "", 1, "x", 2, 1)
    assert drop_repeated_lines(docs.where("false"), id="line").count() == 0
