"""Comma-separated exports with awkward values and broken records."""

import datetime as dt

from repaycast.schemas import RAW_SCHEMAS
from repaycast.sources.ingest import ingest_exports, parse_exports
from repaycast.sources.store import VersionedTable

# Made-up records. The second profile has a comma, a doubled quote and a line break inside one value.
FILES = {
    "user_info": ['1,2018-01,男,30,p01,p01,p01c001,2018-01-05', '2,2018-02,\\N,41,"p,0""2\nx",p02,p02c001,2018-02-05',
                  '3,2018-02,女,young,p01,p02,p02c001,2018-02-05', '4,2018-02', '5,2018-02,女,22,p01,p02,p02c001,2018-02-05,more',
                  '\\N,2018-02,女,22,p01,p02,p02c001,2018-02-05'],
    "user_taglist": ['1,"",2018-01-05', '2,7|8,2018-13-05'],
    "user_behavior_logs": ['1,2018-01-05T10:00:00,1', '1,2018-01-05T10:00:00,9', '1,2018-01-05T10:00:00,x'],
}


def exports(folder):
    for name, schema in RAW_SCHEMAS.items():
        (folder / f"{name}.csv").mkdir(parents=True)
        text = "\n".join([",".join(schema.fieldNames()), *FILES.get(name, [])])
        (folder / f"{name}.csv" / "part-1.csv").write_text(text + "\n", encoding="utf-8")
    return f"file:{folder}"


def test_broken_records_are_set_aside_whole(spark, tmp_path):
    tables, malformed = parse_exports(spark, exports(tmp_path / "in"), list(FILES))
    assert sorted((r.table_name, r.record) for r in malformed.collect()) == [
        ("user_behavior_logs", FILES["user_behavior_logs"][2]), *(("user_info", FILES["user_info"][i]) for i in (2, 3, 4)),
        ("user_taglist", FILES["user_taglist"][1])]
    people = {r.user_id: r for r in tables["user_info"].collect()}
    assert set(people) == {1, 2, None} and people[2].cell_province == 'p,0"2\nx' and people[2].gender is None
    assert people[1].insertdate == dt.date(2018, 1, 5)
    assert [r.taglist for r in tables["user_taglist"].collect()] == [""]


def test_counts_and_rerun(spark, tmp_path):
    folder, out = exports(tmp_path / "in"), f"file:{tmp_path}/out"
    for _ in range(2):
        counts = {r.table_name: tuple(r)[1:] for r in ingest_exports(spark, folder, out).collect()}
        assert counts["user_info"] == (6, 3, 1, 2) and counts["user_behavior_logs"] == (3, 1, 1, 1)
        assert counts["user_taglist"] == (2, 1, 0, 1) and counts["loan_train"] == (0, 0, 0, 0)
        assert VersionedTable(spark, f"{out}/quarantine").current().count() == 7
        assert VersionedTable(spark, f"{out}/tables/user_info").current().count() == 2
