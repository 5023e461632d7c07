import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from barforge.llm.packing import best_fit, empty_bins, pack_documents


def test_pieces_hold_the_ids_of_whole_texts(spark):
    rng = random.Random(1)
    odd = ["", None, " \n ", "It's  <|endoftext|> <|ENDOFTEXT|> 12.5%\tÉTÉ ÉTÉ", " x　y ﬁ é", "été\x0bÀ\x0cΣΑΣ"]
    texts = odd + [" ".join(rng.choice(["the", "Training", "x9z", "über", "naïve,"]) for _ in range(n))
                   for n in (3, 4095, 5000, 9000, 700)]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, piece int")
    rows = pack_documents(spark, docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        pieces[r.doc_id].append(r)
    assert len(pieces) == len(texts)
    for k, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [(r.start, r.length, r.ids_crc32) for r in pieces[k]] == [
            (s, len(ids[s:s + 4096]), zlib.crc32(np.array(ids[s:s + 4096], "<u4").tobytes()))
            for s in range(0, len(ids), 4096)]
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 4096


def test_local_search_empties_bins():
    # Three bins hold 9, 8 and 3; a swap of 5 for 4 makes room for the last.
    sizes = [5, 5, 4, 3, 3]
    start = [[0, 2], [1, 3], [4]]
    assert len(empty_bins(start, sizes, 10)) == 2
    rng = random.Random(2)
    for _ in range(30):
        sizes = [rng.randint(1, 60) for _ in range(rng.randint(1, 80))]
        before = best_fit(sizes, 100)
        after = empty_bins(before, sizes, 100)
        assert len(after) <= len(before)
        assert sorted(k for own in after for k in own) == list(range(len(sizes)))
        assert all(sum(sizes[k] for k in own) <= 100 for own in after)


def test_empty_table(spark):
    assert pack_documents(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
