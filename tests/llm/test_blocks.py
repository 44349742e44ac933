import gc
import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from cdcflow.llm import arrays, blocks
from tests.llm.corpus import split_words

RECORD_DTYPE = np.dtype([("key", "u8"), ("count", "u2")])


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab \n\0é", max_size=40), max_size=8))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = arrays.word_hashes(
        *arrays.to_byte_buffers(pa.array(["skipped", *texts])[1:])
    )
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.tolist(), strict=True)))
        == len(set(words))
        == len(set(hashes.tolist()))
    )


def test_task_code_unpickles_without_package_installed(root):
    script = "import pickle, sys; sys.modules['cdcflow'] = None; pickle.loads(sys.stdin.buffer.read())"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps([arrays, blocks]),
        cwd=root,
        check=True,
    )


def test_split_batches_respects_size_limit_or_yields_single_row():
    batch = pa.record_batch({"text": ["aaaa", None, "bb", "c" * 20, "d"]})
    assert [chunk.num_rows for chunk in arrays.split_batches([batch], "text", 6)] == [
        3,
        1,
        1,
    ]


def test_receives_compressed_and_uncompressed_messages_in_sender_order():
    sizes = {5: 1000, 2: 3, 9: 4, 1: 500, 7: 0}
    sent = {
        n: blocks.records(
            RECORD_DTYPE, key=np.arange(size) + n, count=np.arange(size) % 7
        )
        for n, size in sizes.items()
    }
    int_fields = [(name, pa.int64()) for name in ("receiver", "sender", "size")]
    schema = pa.schema(
        [*int_fields, ("is_squeezed", pa.bool_()), ("body", pa.binary())]
    )
    messages = pa.concat_tables(
        pa.table(
            blocks.send(sender, np.zeros(len(records), np.int64), records),
            schema=schema,
        )
        for sender, records in sent.items()
    )
    assert set(messages["is_squeezed"].to_pylist()) == {True, False}
    received, senders = blocks.receive(messages, RECORD_DTYPE)
    assert received.tolist() == [
        record for sender in sorted(sent) for record in sent[sender].tolist()
    ]
    assert senders.tolist() == [sender for sender in sorted(sent) for _ in sent[sender]]


def test_worker_excludes_modules_from_garbage_collection(spark):
    def unfreeze_gc(batches):
        gc.unfreeze()
        yield from batches

    def count_objects(batches):
        return [{"objects": [len(gc.get_objects())]} for _ in batches]

    df = spark.range(16, numPartitions=16)
    df.mapInArrow(unfreeze_gc, df.schema).collect()
    assert (
        max(
            row.objects
            for row in blocks.map_batches(df, count_objects, "objects long").collect()
        )
        < 12_000
    )
