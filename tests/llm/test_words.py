"""Word hashes of long data, cut into slices, against those of each word by itself."""

import random
import subprocess
import sys

import numpy as np
import pytest

from clickflow.llm import words


def hashes_of(texts):
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    hashes, at = words.hash_words(data, np.cumsum([0, *(len(t.encode()) for t in texts)]))
    return [hashes[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)]


def test_slices_change_no_hash(monkeypatch):
    r = random.Random(1)
    texts = ["".join(r.choice(["a", "B", "é", " ", "\n", "x" * r.randrange(60)]) for _ in range(r.randrange(80))) for _ in range(200)]
    texts += ["", " ", "y" * 500, "z" * 300 + " ", "y" * 500]
    whole = hashes_of(texts)
    one = {}
    for t, found in zip(texts, whole, strict=True):
        split = t.replace("\n", " ").split()
        assert len(found) == len(split)
        for w, h in zip(split, found, strict=True):
            assert one.setdefault(w.replace("B", "b"), h) == h
    assert len(set(one.values())) == len(one)
    for size in (7, 16, 64):
        monkeypatch.setattr(words, "SLICE_BYTES", size)
        assert hashes_of(texts) == whole


@pytest.mark.parametrize("word", ["word ", "word"])
def test_memory_of_a_very_long_text(word):
    """100 MB of text take at most 800 MB, the text and two arrays of 20 million words included; in a process of its own, whose peak is known."""
    code = f"""
import resource, numpy as np
from clickflow.llm.words import hash_words
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
data = np.frombuffer({word!r}.encode() * (100_000_000 // {len(word)}), np.uint8)
hashes, at = hash_words(data, [0, len(data)])
assert len(hashes) == at[1] == {100_000_000 // 5 if word[-1] == " " else 1}
print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)
"""
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True)
    assert int(out.stdout) < 800
