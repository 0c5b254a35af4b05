"""Token counts, token files and pieces against the tokenizer libraries."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from ledgerscope.llm.pieces import PieceCoder, Vocabulary, decode_pieces, encode_pieces, load_vocabulary
from ledgerscope.llm.token_counts import token_counts
from ledgerscope.llm.token_files import KeyIndex, TokenShard, read_token_digests, write_token_files


def content(folder, name):
    with open(os.path.join(folder, name), "rb") as file:
        return file.read()


def test_counts_equal_the_library(spark, odd_docs, odd_texts, tokenizer_dir):
    raw = content(tokenizer_dir, "byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(raw)
    got = {r.doc_id: r for r in token_counts(odd_docs, raw).collect()}
    for i, text in enumerate(odd_texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 512)
    assert token_counts(odd_docs.limit(0), raw).count() == 0


def test_token_files_round_trip(spark, odd_docs, odd_texts, tokenizer_dir):
    raw = content(tokenizer_dir, "word_bpe_49k.json").decode()
    library = Tokenizer.from_str(raw)
    shards = write_token_files(odd_docs, raw, shard_bytes=2000)
    rows, start = sorted(map(tuple, read_token_digests(shards).collect())), 0
    texts = [*enumerate(odd_texts), (5, odd_texts[5])]
    assert len(rows) == len(texts)
    for (key, text), row in zip(sorted(texts, key=lambda x: x[0]), rows):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert row == (key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    opened = [TokenShard(r.asDict()) for r in shards.collect()]
    assert [s.get(3).tolist() for s in opened if s.get(3) is not None] == [[*library.encode("one").ids, 1]]
    assert all(s.get(12345) is None for s in opened)
    assert read_token_digests(write_token_files(odd_docs.limit(0), raw)).count() == 0


def test_key_index_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(2).integers(0, 2**63, 5000, dtype=np.uint64))
    assert sorted(KeyIndex.build(keys).slots(keys).tolist()) == list(range(len(keys)))


def brute_score(coder, text):
    """Best sum of log scores over every segmentation, by recursion over prefixes."""
    own = {*coder.vocabulary.control, *coder.vocabulary.byte_ids}
    scores = {p: s for i, (p, s) in enumerate(zip(coder.vocabulary.pieces, coder.vocabulary.scores)) if i not in own}
    best = [0.0]
    for end in range(1, len(text) + 1):
        options = [best[i] + scores[text[i:end]] for i in range(end) if text[i:end] in scores]
        if text[end - 1] not in scores:
            options.append(best[end - 1] + coder.unknown)
        best.append(max(options))
    return best[-1]


def test_pieces_are_the_best_of_all_segmentations(tokenizer_dir):
    coder = PieceCoder(load_vocabulary(content(tokenizer_dir, "piece_bpe_32k.model")))
    for text in ("international cooperation, really?", "Das Ungetüm 1234 frißt", "  two  spaces\nline ￿x", "¡Mañana!"):
        ids, score, run = coder.encode(text).tolist(), 0.0, b""
        for i in ids:
            if i in coder.vocabulary.byte_ids:
                run += bytes([coder.vocabulary.byte_ids.index(i)])
                try:
                    run.decode()
                except UnicodeDecodeError:
                    continue
                score, run = score + coder.unknown, b""
            else:
                score += coder.vocabulary.scores[i]
        assert abs(score - brute_score(coder, "▁" + text.replace(" ", "▁"))) < 1e-6
        assert coder.decode(np.array(ids)) == text


def test_small_vocabulary_prefers_the_higher_sum():
    pieces = ["<unk>", *(f"<{b}>" for b in range(256)), "▁", "a", "b", "ab", "▁a"]
    scores = [0.0] * 257 + [-2.0, -2.0, -2.0, -3.0, -1.0]
    coder = PieceCoder(Vocabulary(pieces, scores, list(range(1, 257)), frozenset({0})))
    assert [pieces[i] for i in coder.encode("ab b")] == ["▁a", "b", "▁", "b"]


def test_encoded_documents_decode_to_their_texts(spark, odd_docs, odd_texts, tokenizer_dir):
    model = content(tokenizer_dir, "piece_bpe_32k.model")
    encoded = encode_pieces(odd_docs, model)
    assert all(r.round_trip and r.n_pieces == len(r.piece_ids) for r in encoded.collect())
    texts = {r.doc_id: r.text for r in decode_pieces(encoded, model).collect()}
    assert all(texts[i] == (t or "").replace("▁", " ") for i, t in enumerate(odd_texts))
    assert encode_pieces(odd_docs.limit(0), model).count() == 0
