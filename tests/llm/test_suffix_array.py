import numpy as np
from hypothesis import given, settings, strategies as st

from claimsight.llm.suffix_array import permuted_common_prefixes, suffix_array

TEXTS = st.one_of(st.text("ab", max_size=60), st.text("abc\xff", max_size=80),
                  st.lists(st.sampled_from(["banana", "an", "aaaa", "b"]), max_size=20).map("".join))


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_order_and_common_prefixes(text):
    data = text.encode("latin-1") + b"\0"
    array = np.frombuffer(data, dtype=np.uint8)
    order = suffix_array(array)
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    common = permuted_common_prefixes(array, order)
    for a, b in zip(order, order[1:]):
        n = 0
        while max(a, b) + n < len(data) and data[a + n] == data[b + n]:
            n += 1
        assert common[b] == n
