import pytest

from claimsight.llm import line_dedup
from tests.llm.helpers import documents, reference, rows_of


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_same_lines_as_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert rows_of(line_dedup.documents_without_repeated_lines(spark, folder)) == reference(
        folder, line_dedup.DOCUMENTS_WITHOUT_REPEATED_LINES_SQL)


def test_only_the_last_holder_keeps_a_line(spark):
    line, umlaut = "This line is in many documents", "ÜBER zwanzig Zeichen lang"
    rows = [(1, f"{line}\nown"), (2, f" {line.upper()}\t"), (3, f"x\n{line}\n{line}\n"), (4, None), (5, ""),
            (6, umlaut), (7, umlaut.lower()), (8, umlaut), (None, line), (9, "short\nshort"), (10, "short"),
            (11, "short")]
    df = documents(spark, rows, extra=["batch", "high", "dropped"])
    out = line_dedup.drop_repeated_lines(df)
    assert out.columns == [*df.columns, "_lines"]
    got = {r.doc_id: (r.text, r._lines.total, r._lines.dropped) for r in out.collect()}
    assert got == {1: ("own", 2, 1), 2: ("", 1, 1), 3: (f"x\n{line}\n{line}\n", 4, 0), 4: (None, 1, 0), 5: ("", 1, 0),
                   6: (umlaut, 1, 0), 7: (umlaut.lower(), 1, 0), 8: (umlaut, 1, 0), None: (line, 1, 0),
                   9: ("short\nshort", 2, 0), 10: ("short", 1, 0), 11: ("short", 1, 0)}
    assert line_dedup.drop_repeated_lines(df.limit(0)).collect() == []


def test_full_levels_are_merged(spark):
    runs = line_dedup.LineRuns(runs_per_level=2)
    for n in range(5):
        runs.add(spark.createDataFrame([(1, 1, n), (2, n, n)], "high long, low long, doc_id long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert rows_of(runs.repeated(2)) == [(1, 1, 5, 4)]
