"""Token files and packed sequences: exact round trips through the tokenizer library."""

import os

import numpy as np
import pytest

from pricelake.llm import packing, token_files
from pricelake.llm.tokenization import WordTable

TEXTS = ["", "a   b\n\n  c", " lead", "x \n y", "it's  Don'T  ", "ΑΣ ΑΣ. é x", "\n", "a.b,c. d!. e,, f", "x | y |a", "a\tb  c", "Ⅷ １２ ab12\nNew line, then. Words", "one two\nthree four. five, six",
         "a İ, b İ\nİ!! c&&& \u0958, d", "x <|endoftext|> y", "é\ne\u0301. \u0301a"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def _plain(words, text, end):
    return np.array([*words.tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


def test_word_table_equals_the_library(tokenizer):
    words = WordTable(tokenizer)
    for text in TEXTS + TEXTS:
        assert words.ids(text, 2) == _plain(words, text, 2), text


def test_levels_give_every_id_back():
    ids = np.random.default_rng(1).choice([0, 5, 255, 256, 65535, 65536, 50000, 2**32 - 1], 3000).astype("<u4")
    levels = token_files.pack_ids(ids)
    assert (token_files.unpack_ids(levels) == ids).all()
    assert [token_files.id_at(levels, k) for k in range(len(ids))] == ids.tolist()


def test_files_hold_all_documents_in_order(spark, table, tokenizer, tmp_path):
    rows = [*enumerate(TEXTS), (50, None), (50, "again"), (None, "no id"), (60, "long words " * 3000)]
    path = str(tmp_path / "tokens")
    token_files.write_token_files(table(rows), path, tokenizer, 2)
    found = sorted(token_files.read_documents(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted([d for d, _ in rows], key=lambda d: -1 if d is None else d)
    words = WordTable(tokenizer)
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in found) == sorted((str(d), _plain(words, t, 2)) for d, t in rows)
    every = np.frombuffer(b"".join(bytes(r.ids) for r in found), "<u4")
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    for place in (0, 17, len(every) - 1):
        assert token_files.read_token(spark, path, place) == every[place]
    with pytest.raises(IndexError):
        token_files.read_token(spark, path, len(every))


def test_fullest_choice_is_optimal():
    assert sum(packing.fullest({5: 2, 3: 1, 7: 1}, 11)) == 10
    assert sorted(packing.fullest({4: 3, 6: 1}, 12)) == [4, 4, 4]
    assert packing.fullest({9: 1}, 3) == []


def test_packed_sequences_hold_every_id_once(table, tokenizer):
    rows = [*enumerate(TEXTS), (50, None), (51, "many words here " * 900)] + [(100 + k, "tree " * k) for k in range(60)]
    pieces = packing.pack_documents(table(rows), tokenizer, 1, size=128).collect()
    words, sequences = WordTable(tokenizer), {}
    for doc, text in rows:
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == _plain(words, text, 1)
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n == 128 or n & (n - 1) == 0 for n in sequences.values())
