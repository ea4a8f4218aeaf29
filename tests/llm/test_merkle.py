from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from eventmart.llm import merkle
from tests.llm.rows import SCHEMA, odd_texts


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def reduced(nodes):
    """The root, and what each node meets on its way there."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for i, place in enumerate(at):
            run = list(runs[place // 3])
            proofs[i].append((run[:place % 3], run[place % 3 + 1:]))
        nodes, at = [digest(*run) for run in runs], [place // 3 for place in at]
    return nodes[0], proofs


def expected(docs):
    trees = {}
    for row in sorted(docs, key=lambda row: row[0]):
        trees.setdefault(row[3], []).append(row)
    sources = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    leaves = {name: [digest(*map(field, (row[0], row[3], row[2], row[4], row[1]))) for row in trees[name]] for name in sources}
    below = {name: reduced(leaves[name]) for name in sources}
    root, above = reduced([below[name][0] for name in sources])
    found = {}
    for name, upper in zip(sources, above):
        for row, leaf, proof in zip(trees[name], leaves[name], below[name][1]):
            proof = proof + upper
            text = row[1]
            if text is not None and checksum(row[0]) % 2 == 0:
                text = text.replace("\n", "")
            folded = digest(*map(field, (row[0], row[3], row[2], row[4], text)))
            for before, after in proof:
                folded = digest(*before, folded, *after)
            siblings = [node for before, after in proof for node in before + after]
            found[row[0]] = (leaf, below[name][0], root, digest(*siblings), folded, folded == root)
    return found


def checksum(value):
    return crc32(str(value).encode())


@pytest.mark.parametrize("height", [1, 2, 7])
def test_manifest_equals_one_built_in_memory(spark, scratch, monkeypatch, height):
    monkeypatch.setattr(merkle, "HEIGHT", height)
    texts = odd_texts() + [f"line {i}\nnext" for i in range(60)]
    sources = [None, "", "hot", "hot", "hot", "é", "z", "b c"]
    docs = [(3 * i, text, None if i % 4 == 0 else "en", sources[i % 8], None if text is None else len(text))
            for i, text in enumerate(texts)]
    spark.createDataFrame(docs, SCHEMA).repartition(5).withColumn("tree", F.lit("extra")).write.parquet(f"{scratch}/documents.parquet")
    rows = merkle.run_manifest(spark, scratch).collect()
    assert {row.doc_id: tuple(row)[1:] for row in rows} == expected(docs)
    assert 0 < sum(row.verified for row in rows) < len(rows) == len(docs)


@pytest.mark.parametrize("count", [0, 1, 2])
def test_few_rows(spark, scratch, count):
    docs = [(i, "a\nb", "en", "one", 3) for i in range(count)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    rows = merkle.run_manifest(spark, scratch).collect()
    assert {row.doc_id: tuple(row)[1:] for row in rows} == (expected(docs) if docs else {})


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = spark.createDataFrame([(1, "a", "x", "x")] * 4 + [(None, "a", "y", "y")], "id long, source string, leaf string, shown string")
    found = merkle.manifest(rows, ["id"]).collect()
    assert len(found) == 5
    assert {merkle.fold(row.leaf, row.before, row.after) for row in found} == {row.root for row in found} == {row.folded for row in found}
    assert len({row.root for row in found}) == 1
