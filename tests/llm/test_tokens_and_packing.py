import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from marketlake.llm import packing, token_counts

ODD = [None, "", " ", "  ", "a  b", "a   b", "\n \n", "a\n  b", "aaaa" * 3000, "<|endoftext|>", "a\n <|endoftext|>\n b",
       "\x1c a \x1d", "日本語 テキスト", "😀 😀😀", "it's we'll I'D 12 3४५ ½²", "x" * 100_000]


def random_texts(count):
    rng = random.Random(5)
    return ["".join(rng.choice(" \n\tab1.'sé\r\x85日<|") for _ in range(rng.randint(0, 60))) for _ in range(count)]


def library_ids(path, texts):
    encoded = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [e.ids for e in encoded]


def test_counts_equal_the_library(documents, tokenizer):
    texts = ODD + random_texts(2000)
    found = token_counts.count_tokens(documents([(i, t, "s") for i, t in enumerate(texts)]), tokenizer, 100).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in found] == [len(i) for i in library_ids(tokenizer, texts)]
    assert [r["n_bytes"] for r in found] == [len((t or "").encode()) for t in texts]
    assert all(r["over_limit"] == (r["n_tokens"] > 100) for r in found)
    assert token_counts.count_tokens(documents([]), tokenizer, 100).count() == 0


def test_very_long_white_space_is_packed(documents, tokenizer):
    texts = ["a" + " " * 2_000_000 + "b", " \n" * 30_000 + "<|endoftext|>", "\t" * 12_000]
    found = packing.token_pieces(documents([(i, t, "s") for i, t in enumerate(texts)]), tokenizer, 10**9).orderBy("doc_id").collect()
    assert [r["ids"][:-1] for r in found] == library_ids(tokenizer, texts)


def test_sequences_give_back_every_document(documents, tokenizer):
    texts = ODD + random_texts(300) + ["same text"] * 50
    found = packing.pack_documents(documents([(i, t, "s") for i, t in enumerate(texts)]), tokenizer, 128).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        ids = np.array(r["ids"], dtype="<u4")
        assert len(ids) == r["length"] and zlib.crc32(ids.tobytes()) == r["ids_crc32"]
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["ids"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, ids in enumerate(library_ids(tokenizer, texts)):
        joined = []
        for n, (piece, start, part) in enumerate(sorted(pieces[i])):
            assert piece == n and start == len(joined) and (n == 0 or len(part) == 128)
            joined += part
        assert joined == [*ids, 0]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128
    assert packing.pack_documents(documents([]), tokenizer, 128).count() == 0


def test_missing_and_repeated_ids_are_packed(documents, tokenizer):
    found = packing.pack_documents(documents([(None, "a", None), (None, "a", None), (1, "a", "s"), (1, "a", "s")]), tokenizer, 8)
    assert len({(r["sequence_id"], r["offset"]) for r in found.collect()}) == 4


def test_few_sequences_for_many_kinds_of_lengths():
    rng = np.random.default_rng(2)
    for lengths in (rng.integers(1, 1025, 20_000), rng.integers(300, 700, 20_000), np.minimum(rng.exponential(200, 20_000) + 1, 1024),
                    np.full(5_000, 341), np.array([1024]), np.array([3])):
        counts = Counter(lengths.astype(int).tolist())
        packer = packing.Packer(counts, 1024).pack()
        used = np.zeros(packer.sequences, int)
        for p in packer.placements:
            n = np.arange(p.end - p.first)
            np.add.at(used, p.sequence + n // p.each, p.length)
        assert used.max() <= 1024 and used.sum() == lengths.astype(int).sum()
        best = _first_fit_decreasing(counts, 1024)
        assert packer.sequences <= best * 1.01 + 1


def _first_fit_decreasing(counts, capacity):
    rooms = []
    for length in sorted(counts.elements() if isinstance(counts, Counter) else counts, reverse=True):
        for i in range(max(0, len(rooms) - 400), len(rooms)):
            if rooms[i] >= length:
                rooms[i] -= length
                break
        else:
            rooms.append(capacity - length)
    return len(rooms)
