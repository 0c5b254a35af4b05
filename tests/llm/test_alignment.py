"""Token links against a direct alignment of whole texts by the tokenizer libraries."""

import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerscope.llm import alignment as al
from tests_llm_data import prose

CHARS = [*"ab. ,'s\n\t\r   é\x1c\x85x1<>{}();\"*/\x0b🙂ß", "　", " ", " ", " the", " code"]


@pytest.fixture(scope="module")
def files(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json")) as a, open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def direct(texts, files):
    """Links and groups of every text, from its byte ranges."""
    a_side, b_side = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a_side.encode_special_tokens = True
    entries = al.byte_entries(files[0])
    out = []
    for text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        b_bytes = [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(entries[i] for i in a) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            out.append(([], [], [], []))
            continue
        spans = []
        for sizes in ([len(entries[i]) for i in a], [len(x) for x in b_bytes]):
            ends = [sum(sizes[: i + 1]) for i in range(len(sizes))]
            spans.append([(e - s, e) for s, e in zip(sizes, ends)])
        links = [(x, y) for x, (s, e) in zip(a, spans[0]) for y, (t, f) in zip(b, spans[1]) if s < f and t < e]
        groups, shared = defaultdict(lambda: ([], [])), sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        for side, ids in enumerate((a, b)):
            for i, (_, e) in zip(ids, spans[side]):
                groups[next(c for c in shared if c >= e)][side].append(i)
        out.append((a, b, links, [groups[c] for c in shared]))
    return out


def expected(texts, files):
    aligned = direct(texts, files)
    counts = Counter(link for _, _, links, _ in aligned for link in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for a, b, links, groups in aligned:
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        yield len(a), len(b), len(groups), len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links), text


@pytest.mark.parametrize("held", [4_000_000, 40])
def test_links_equal_a_direct_alignment(spark, files, odd_texts, monkeypatch, held):
    monkeypatch.setattr(al, "_HELD_PAIRS", held)
    rng = random.Random(3)
    texts = [t for t in odd_texts if len(t or "") < 5000] + ["▁ mark", "<s> </s>", prose(4, 60), prose(4, 60)]
    texts += ["".join(rng.choice(CHARS) for _ in range(rng.randrange(1, 30))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 3, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_best int, b string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in al.aligned_tokens(docs, *files).collect()}
    assert [got[i] for i in range(len(texts))] == list(expected(texts, files))


def test_counts_are_added_in_a_tree(spark, files, monkeypatch):
    monkeypatch.setattr(al, "_FAN", 2)
    docs = spark.createDataFrame([(i, prose(i % 3, 30)) for i in range(40)], "doc_id long, text string").repartition(7)
    got = {r.doc_id: r.count_sum for r in al.aligned_tokens(docs, *files).collect()}
    assert [got[i] for i in range(40)] == [e[5] for e in expected([prose(i % 3, 30) for i in range(40)], files)]


def test_empty_tables_and_long_texts(spark, files):
    docs = spark.createDataFrame([(1, "x" * 200_000 + " " + prose(1, 20_000)), (None, "no id")], "doc_id long, text string")
    assert al.aligned_tokens(docs.limit(0), *files).count() == 0
    rows = {r.doc_id: r for r in al.aligned_tokens(docs, *files).collect()}
    assert rows[1].n_links == rows[1].n_a + rows[1].n_b - rows[1].n_groups and rows[None].n_a > 0
