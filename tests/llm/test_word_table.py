"""Ids from the table of encoded words against the tokenizer run on whole texts."""

import os

import numpy as np
import pytest
from test_near_copies import made_up_texts
from tokenizers import Tokenizer

from clickflow.llm import packing, tokens, word_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("together", [1 << 22, 100])
def test_ids_equal_those_of_whole_texts(spark, monkeypatch, together):
    monkeypatch.setattr(word_table, "TOGETHER", together)
    monkeypatch.setattr(word_table, "SEEN", together)
    texts = [t for _, t in made_up_texts(5, 80)] + ["Éa É a 中文 don't x.y,Z!", "Word" * 3000, "\t\n", "a  B"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, hash int")
    table = word_table.encode_words(docs, tokens.word_encoder(PATH))
    found = {}
    for r in packing.pack(docs, table, end_id=1).collect():
        found.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
    whole = Tokenizer.from_file(PATH)
    for i, t in enumerate(texts):
        ids = np.frombuffer(b"".join(x for _, x in sorted(found[i])), "<u4").tolist()
        assert ids == [*whole.encode(t or "", add_special_tokens=False).ids, 1], t


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, word_table.encode_words(docs, tokens.word_encoder(PATH)), end_id=1).collect() == []
