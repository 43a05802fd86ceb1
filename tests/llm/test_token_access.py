"""Random access to the sequences of a token file."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from sonicat.llm import tokenfiles
from sonicat.llm.tokens import tokenizer_file


def test_sequences_lie_in_the_mapped_file(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i} " * (i % 50)) for i in range(400)], "doc_id int, text string").coalesce(1)
    listed = tokenfiles.write_token_files(docs, f"{tmp_path}/new", tokenizer_file(), length=16)
    plain = Tokenizer.from_file(tokenizer_file())
    expected = [n for i in range(400) for n in [*plain.encode(f"text {i} " * (i % 50), add_special_tokens=False).ids, 0]]
    found = []
    for shard in spark.read.parquet(listed).orderBy("shard").collect():
        path = f"{tmp_path}/new/files/{shard['path']}"
        file = tokenfiles.MappedSequences(path)
        with open("/proc/self/maps") as maps:
            spans = [[int(x, 16) for x in line.split()[0].split("-")] for line in maps if line.rstrip().endswith(path)]
        own = []
        for i in reversed(range(len(file))):
            ids, mask = file[i]
            address = ids.__array_interface__["data"][0]
            assert any(a <= address and address + ids.nbytes <= b for a, b in spans)
            assert len(ids) == len(mask) == 16 and not ids.flags.writeable
            own.append(ids[np.array(mask)].tolist())
        found += [n for ids in reversed(own) for n in ids]
        with pytest.raises(IndexError):
            file[len(file)]
    assert found == expected
