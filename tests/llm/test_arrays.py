import numpy as np

from tributo.llm.arrays import ArrayFile, SlicedArrays, expand, squeeze


def test_slices_are_the_same_from_mapped_memory_and_from_a_stream(tmp_path):
    values = np.arange(1000, dtype=np.uint64) * 7
    with ArrayFile(str(tmp_path), "5") as out:
        for part in np.array_split(values, 3):
            out.write(part)
    mapped, streamed = SlicedArrays(str(tmp_path), np.uint64), SlicedArrays(str(tmp_path), np.uint64)
    streamed.local = False
    for start, n in ((0, 1000), (333, 2), (999, 1), (5, 0)):
        for reader in (mapped, streamed):
            assert reader.read(5, start, n).tolist() == values[start : start + n].tolist()


def test_squeezed_bytes_come_back():
    for data in (b"", b"a", bytes(range(256)) * 50):
        assert expand(squeeze(data)) == data
