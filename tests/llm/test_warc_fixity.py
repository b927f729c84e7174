"""Archives written by the test, one replica damaged in known places (made up for the test)."""

from clickflow.llm import warc_fixity


def record(i, size):
    body = (f"page {i} " * size).encode()
    return b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n" % len(body) + body + b"\r\n\r\n"


def test_audit_finds_damaged_records(spark, tmp_path):
    places = {}
    for side in ("one", "two"):
        (tmp_path / side).mkdir()
        for name in ("a.warc", "b.warc", "c.warc"):
            records = [record(i, 1 + i * 37 % 900) for i in range(400)]
            at = [sum(map(len, records[:i])) for i in range(400)]
            data = bytearray(b"".join(records))
            if side == "two" and name != "c.warc":
                for i in (3, 250) if name == "a.warc" else (399,):
                    data[at[i] + 70] ^= 1
                    places[name, at[i]] = True
            (tmp_path / side / name).write_bytes(data)
    trees = [warc_fixity.build_tree(warc_fixity.read_records(spark, str(tmp_path / side))) for side in ("one", "two")]
    assert trees[0].records.count() == 1200
    found = warc_fixity.audit(*trees).collect()
    assert {(r.archive, r.offset) for r in found} == set(places)
    assert all(r.expected and r.found and r.expected != r.found for r in found)


def test_missing_null_and_empty(spark):
    schema = "archive string, offset long, record binary, hash int"
    one = spark.createDataFrame([("a", 0, b"x", 1), ("a", 0, b"x", 1), ("a", 9, None, 1), (None, 0, b"y", 1), ("a", 1 << 22, b"z", 1)], schema)
    two = spark.createDataFrame([("a", 0, b"x", 1), ("a", 9, b"", 1), (None, 0, b"y", 1)], schema)
    a, b, none = (warc_fixity.build_tree(t) for t in (one, two, one.limit(0)))
    rows = {(r.archive, r.offset, r.expected is None, r.found is None) for r in warc_fixity.audit(a, b).collect()}
    assert rows == {("a", 9, False, False), ("a", 1 << 22, False, True)}
    assert warc_fixity.audit(a, none).count() == 4
    assert warc_fixity.audit(none, none).count() == 0
