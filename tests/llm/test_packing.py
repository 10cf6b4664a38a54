import os
import zlib

import numpy as np
import pytest

from apiary.llm.packing import packed_pieces
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_pieces_rebuild_every_document(spark, odd_docs, no_docs, vocabulary):
    from tokenizers import Tokenizer

    # The same vocabulary, encoded by another library.
    tokenizer = Tokenizer.from_file(vocabulary.replace(".tiktoken", ".json"))
    more = ["a  b", "x\n\ny \n z", "it's 12ab we'll!  ", "tab\there", "no break   wide", "a\x1cb \x85c", "<|endoftext|> here", "a <|endoftext|><|endoftext|>b", "x" + " " * 1_100_000 + "y", "l1\nl2 　", "日本 語\nです", " lead", "'s 's\n's", "a\x00b c"]
    extra = spark.createDataFrame([(100 + i, t) for i, t in enumerate(more)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(extra)
    texts = [(d, t) for d, t, _ in ODD_TEXTS] + [(100 + i, t) for i, t in enumerate(more)]
    rows = packed_pieces(docs, vocabulary, length=64).collect()
    found, fill = {}, {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        ids = np.frombuffer(r["ids"], "<u4")
        assert len(ids) == r["length"] > 0 and r["ids_crc32"] == zlib.crc32(r["ids"]) and r["offset"] == fill.get(r["sequence_id"], 0)
        fill[r["sequence_id"]] = r["offset"] + len(ids)
        if r["start"] == 0:
            found.setdefault(r["doc_id"], []).append([])
        assert len(found[r["doc_id"]][-1]) == r["start"]
        found[r["doc_id"]][-1].extend(ids.tolist())
    assert sorted(fill) == list(range(len(fill))) and all(n == 64 for s, n in fill.items() if s < len(fill) - 1)
    wanted = {}
    for doc_id, text in texts:
        wanted.setdefault(doc_id, []).append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
    assert found == wanted
    assert packed_pieces(no_docs, vocabulary).count() == 0
