"""Source mix, classifier, page text, packing and token files on rows made up for the tests."""

import os
import zlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickflow.llm import html_text, id_coder, packing, quality_model, source_mix, token_files, tokens

ODD = [None, "", "One", " a", "a ", "a  b", "a\n b", "a \nb", "don't  STOP", "é ́x", "x\x1cy \x1c z \x01 w", "<|endoftext|> a", "日本語 テスト", "long" * 50, "word " * 3000]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(("make", "name"), [(tokens.byte_level_encoder, "byte_bpe_50k.json"), (tokens.word_encoder, "word_bpe_49k.json")])
def test_pieces_give_the_ids_of_whole_texts(make, name):
    whole = Tokenizer.from_file(path(name))
    for text, ids in zip(ODD, make(path(name)).encode_all(ODD), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_packing_covers_each_document(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")
    encoder = tokens.word_encoder(path("word_bpe_49k.json"))
    found = {}
    pieces = packing.pack(docs, encoder, 1, most=64).orderBy("doc_id", "start").collect()
    for r in pieces:
        assert r.length & (r.length - 1) == 0 and r.length <= 64 and len(r.ids) == 4 * r.length
        assert r.start == len(found.get(r.doc_id, b"")) // 4
        found[r.doc_id] = found.get(r.doc_id, b"") + r.ids
    assert found == {i: encoder.encode(t) + b"\1\0\0\0" for i, t in enumerate(ODD)}
    assert len({r.sequence_id for r in pieces}) == len(pieces)


def test_token_files_round_trip(spark, tmp_path):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)][::-1], "doc_id long, text string")
    encoder = tokens.byte_level_encoder(path("byte_bpe_50k.json"))
    files = token_files.write_tokens(docs, encoder, 0, str(tmp_path))
    start = 0
    for r in token_files.read_tokens(spark, str(tmp_path), files).orderBy("doc_id").collect():
        assert (r.start, r.ids) == (start, encoder.encode(ODD[r.doc_id]) + bytes(4))
        start += r.n_tokens
    assert start == sum(n for _, n in files)


def test_damaged_block_is_noticed():
    ids = np.random.default_rng(0).integers(0, 50000, 9000).astype(np.uint32)
    words, used, sums, distinct = id_coder.encode(ids)
    assert (id_coder.decode(words, used, sums, distinct, len(ids)) == ids).all()
    words[50] ^= 1
    with pytest.raises(ValueError, match="block 0"):
        id_coder.decode(words, used, sums, distinct, len(ids))


@pytest.mark.parametrize("make_ids", [
    lambda r: [],
    lambda r: [2**32 - 1] * 5000,
    lambda r: r.integers(0, 2**32, 300_000),
    lambda r: r.zipf(1.2, 60_000) % 2**32,
    lambda r: np.tile(r.integers(0, 2**32, 700), 30),
])
def test_any_32_bit_ids_come_back(make_ids):
    ids = np.array(make_ids(np.random.default_rng(3))).astype(np.uint32)
    words, used, sums, distinct = id_coder.encode(ids)
    assert (id_coder.decode(words, used, sums, distinct, len(ids)) == ids).all()


def test_files_are_smaller_than_general_compression():
    """Ids drawn as words are, the most frequent most often, without any order between them."""
    r = np.random.default_rng(4)
    share = 1 / (np.arange(20_000) + 3)
    ids = r.permutation(100_000)[r.choice(20_000, 400_000, p=share / share.sum())].astype("<u4")
    packed = token_files.pack_file([1], [len(ids)], ids)
    assert (token_files.unpack_file(packed)[2] == ids).all()
    blocks = ids.reshape(-1, 4000)
    assert len(packed) < sum(len(zlib.compress(b.tobytes(), 9)) for b in blocks)


def test_source_mix_targets(spark):
    rows = [(i, "w " * 10, s, 0) for s, n in (("a", 400), ("b", 3000), (None, 5000)) for i in range(len(s or "") * 10**5, len(s or "") * 10**5 + n)] + [(-1, None, "c", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    planned = source_mix.plan_copies(docs).groupBy("doc.source").agg({"target": "max", "copies": "sum"}).collect()
    got = {r.source: (r["max(target)"], r["sum(copies)"] * 10) for r in planned}
    # 126,000 words to share by weights 5, 2, 1 and 5; a and c stop at twice their words, the others share the rest 2 to 5.
    assert got["a"] == (8000, 8000) and got["c"] == (0, 0)
    for source, target in (("b", 118_000 * 2 / 7), (None, 118_000 * 5 / 7)):
        assert got[source][0] == pytest.approx(target) and got[source][1] == pytest.approx(target, rel=0.05)
    assert source_mix.mix(docs).columns == docs.columns


def test_classifier_tells_made_up_junk(spark):
    r = random.Random(2)
    text = lambda junk: " ".join(r.choice("abcdefgh") * r.randrange(1, 6) + ("##" if junk else "") for _ in range(80))
    docs = spark.createDataFrame([(i, text(i % 4 == 0)) for i in range(600)] + [(9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 400)] + [(9000, None)], "doc_id long, quality int")
    scores = dict(quality_model.score(docs, quality_model.fit(docs, labels)).collect())
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 602
    assert sum((scores[i] >= 0.5) == (i % 4 != 0) for i in range(400, 600)) >= 195
    assert quality_model.score(docs, quality_model.fit(docs, labels.limit(0))).first().score == pytest.approx(0.5)


def test_main_text():
    page = """<html><head><title>T</title><script>var a="<p>x</p>"</script></head><body><nav><a href=/>Home</a></nav>
    <article><h1>A &amp; B</h1><p>Short.<p>It is the   story of a man<br>and his dog.</p><div class="comments"><p>It is the best of all.</p></div></article>
    <aside>The weather is fine and it is warm</aside><footer>&copy; it</footer></body>"""
    assert html_text.main_text(page) == "A & B\nShort.\nIt is the story of a man and his dog."
    assert [html_text.main_text(x) for x in (None, "", "plain  text", "<p>open <b>tag")] == ["", "", "plain text", "open tag"]
    loose = '<div class="menu"><a href=/>One two</a></div><p>' + "the word " * 30 + '</p><p>Brief.</p><div><a href=/>Read more here</a></div>'
    assert html_text.main_text(loose) == ("the word " * 30).strip() + "\nBrief."


def test_stray_quotes_end_with_their_tag():
    for tag in ("<p title=it's>", '<p title="a>', "<p title='a>b\' class = \"c>d\">", '<p title=5">'):
        assert html_text.main_text(f"{tag}It is the text.</p>") == "It is the text."


def test_form_around_the_page():
    """Made-up pages in one form, as some servers write them, with a form for readers at their end."""
    text, search = "the word " * 30, '<form><p>It is the place to search for all that you want</p><input value="Go"></form>'
    reply = f'<div><form><p>{"write to us " * 20}</p><textarea>It is the text</textarea></form></div>'
    assert html_text.main_text(f"<body><form action=/><nav>Home</nav><p>{text}</p><p>It is the end of it.</p></form></body>") == f"{text.strip()}\nIt is the end of it."
    assert html_text.main_text(f"<body>{search}<p>{text}</p>{reply}</body>") == text.strip()


def test_layout_wrappers_do_not_hide_the_article():
    """Made-up pages whose wrappers carry the names of parts they do not consist of."""
    first, second, talk = ("the word " * 30).strip(), "It is the end of the story.", ("a reply to it " * 40).strip()
    side, comments = '<div class="sidebar"><p>All of the latest news in the city</p></div>', f'<div class="comments"><p>{talk}</p></div>'
    text = f"<p>{first}</p><p>{second}</p>"
    for page in (
        f'<div class="content with-sidebar"><article>{text}</article>{side}</div>',
        f'<div id="page" class="no-comments">{text}{side}</div>',
        f'<div id="page" class="no-comments">{text}{comments}</div>',
        f'<div class="with-sidebar"><article>{text}</article><div id="comments"><article class="comment-body"><p>{talk}</p></article></div></div>',
        f"<div>{text}</div>{comments}",
    ):
        assert html_text.main_text(f"<body>{page}<footer>It is the foot of the page</footer></body>") == f"{first}\n{second}"
    assert html_text.main_text('<div class="footer">Imprint</div>') == ""
