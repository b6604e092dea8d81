"""Round-trip and size tests for packed postings."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ridecast.llm.postings import pack_postings, unpack_postings

BIGINTS = st.integers(-(2**63), 2**63 - 1)
IDS = BIGINTS | st.sampled_from([-(2**63), -1, 0, 1, 254, 255, 256, 2**63 - 1])


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), BIGINTS, IDS)))
def test_postings_round_trip_regardless_of_row_order(postings):
    packed = pa.table(pack_postings(*np.array(postings, np.int64).reshape(-1, 3).T))
    shingles, doc_ids = unpack_postings(packed.sort_by([("bucket", "descending")]))
    expected = sorted(postings, key=lambda posting: -posting[0])
    assert list(zip(shingles.tolist(), doc_ids.tolist())) == [
        posting[1:] for posting in expected
    ]


def test_ascending_ids_pack_to_about_one_byte_each_even_when_unique_within_bucket():
    doc_ids = np.arange(10**12, 10**12 + 100_000)
    assert pack_postings(doc_ids % 100, doc_ids, doc_ids).drop_columns(
        "shingles"
    ).nbytes < 1.1 * len(doc_ids)
