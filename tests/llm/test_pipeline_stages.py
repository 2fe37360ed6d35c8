import glob
import zlib
from collections import defaultdict

import corpus_pipeline
import numpy as np
import pytest
from odd_texts import prose
from parcelhouse.llm.tokens import text_encoder

# A credential made up for the test.
SECRET = "password = Zq81kfPw0x7Lm"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good texts, bad ones (no prose, only marks), copies and a credential."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    good = [f"{prose(i, 60)} number{i} ends {i * 37} here" for i in range(120)]
    bad = [" ".join(f"|{j}|!!{i * j % 91}" for j in range(60)) for i in range(60)]
    rows = [(i, t, "en", f"src{i % 3}", len(t)) for i, t in enumerate([*good, *bad, good[5], good[6], f"{good[7]} {SECRET}"])]
    rows.append((None, good[8], None, None, None))
    more = [(*r, "x", 1) for r in rows]
    spark.createDataFrame(more, "doc_id long, text string, lang string, source string, n_chars long, block string, _at int").repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 120), 0) for i in range(180)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows


def test_all_stages_take_effect(spark, corpus, vocabulary):
    folder, rows = corpus
    before = set(glob.glob(spark.sparkContext.getCheckpointDir().removeprefix("file:") + "/**/llm/*", recursive=True))
    packed = corpus_pipeline.run(spark, folder).collect()
    left = {p.rsplit("/", 1)[1].rsplit("-", 1)[0] for p in set(glob.glob(spark.sparkContext.getCheckpointDir().removeprefix("file:") + "/**/llm/*", recursive=True)) - before}
    assert left <= {name.replace(" ", "-") for name, _ in corpus_pipeline.STAGES} | {"pieces"}
    places, pieces = defaultdict(list), defaultdict(set)
    for r in packed:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].add((r["piece"], r["ids_crc32"]))
    for found in places.values():
        ends = np.cumsum([n for _, n in sorted(found)])
        assert [o for o, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert not set(range(120, 180)) & set(pieces)  # texts of marks only
    assert not {180, 181} & set(pieces)  # copies of earlier documents
    text = {i: t for i, t, *_ in rows} | {182: rows[182][1].replace(SECRET, "[secret]")}
    crc = lambda t: zlib.crc32(text_encoder(vocabulary).encode(t) + (2).to_bytes(4, "little"))
    assert all(pieces[i] == {(0, crc(text[i]))} for i in pieces if i is not None)
    assert len(set(range(120)) & set(pieces)) >= 110


def test_stages_take_any_dataframe(spark, corpus, docs):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, corpus[0]).columns == docs.columns
