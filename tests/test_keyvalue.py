from conftest import line_table
from textloom.plans import documents, keyvalue

# Made-up key/value lines; 'é' takes two bytes and the line without a
# separator still advances the offsets.
KV = ["é;1", "nosep", "k;v;w", "k;", ";v", "k;;v"]


def test_describe_offsets(spark):
    got = {r.offset: r.text for r in keyvalue.describe_key_values(line_table(spark, {"a": KV})).collect()}
    assert got == {0: "key:é and value: 1", 11: "key:k and value: v;w", 17: "key:k and value: ",
                   20: "key: and value: v", 23: "key:k and value: ;v"}


def test_offsets_restart_per_file_and_count_cr(spark):
    lines = line_table(spark, {"a": ["x;1\r", "y;2"], "b": ["z;3"]})
    got = {(r.file_name, r.offset): (r.key, r.value) for r in keyvalue.key_value_table(lines).collect()}
    assert got == {("a", 0): ("x", "1"), ("a", 5): ("y", "2"), ("b", 0): ("z", "3")}


def test_counts_and_values(spark):
    lines = line_table(spark, {"a": ["title;A", "title;B", "title;A", "Title;C", ";e", "nosep"]})
    assert {r.key: r.n for r in keyvalue.kv_key_counts(lines).collect()} == {"title": 3, "Title": 1, "": 1}
    values = {r.key: r.values for r in keyvalue.kv_values_per_key(lines).collect()}
    assert values == {"title": ["A", "B"], "Title": ["C"], "": ["e"]}


def test_document_lines(spark):
    docs = spark.createDataFrame([(1, "k v\r\nnospace\nx y z\n"), (2, None), (3, "")], "doc_id long, text string")
    got = {(r.doc_id, r.offset): r.text for r in documents.documents_describe_lines(docs).collect()}
    assert got == {(1, 0): "key:k and value: v", (1, 13): "key:x and value: y z"}


def test_catalogue_takes_the_last_value_of_a_key(spark):
    lines = line_table(spark, {"a": ["title;A", "year;1;2\r", "title;", "Title;C"], "b": ["nosep"], "c": ["note; x "]})
    found = keyvalue.metadata_records(lines.union(lines), ("title", "year", "note"))
    assert sorted(map(tuple, found.collect())) == [("a", "", "1;2", None), ("b", None, None, None), ("c", None, None, " x ")]
