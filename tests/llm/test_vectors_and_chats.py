"""Embedding groups, graph components and chat formatting."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from xdrlens.llm.chat import ChatTemplate, chat_digests, format_chats
from xdrlens.llm.components import connected_components
from xdrlens.llm.vector_duplicates import group_near_vectors

TEMPLATE = ChatTemplate()


def test_vectors_link_by_cosine(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 32))
    vectors = np.concatenate([base, base[:20] + 0.05 * rng.normal(size=(20, 32)), base[:1]])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(100, None), (101, [0.0] * 32), (102, [1.0, None]), (103, [math.nan] * 32), (104, [])]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in group_near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    assert {i: n for i, (n, _) in found.items() if i < 100} == {i: int(linked[i].sum()) - 1 for i in range(len(vectors))}
    assert found[60] == (2, 0) and found[25] == (0, 25)
    assert all(found[i] == (0, i) for i in range(100, 105))


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(201)} | {500: 500, 501: 500}


# Made-up turns full of control strings.
PIECES = st.sampled_from([*TEMPLATE.controls, "<", "\\", "s>", "[", "INST]", "/", "ok", "\n", "<\\s>", ">"])
TEXT = st.lists(PIECES, max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.sampled_from(["system", "user", "assistant", ""]), TEXT), TEXT), max_size=5))
def test_formatted_chats_read_back(turns):
    assert TEMPLATE.read("".join(text for text, _ in TEMPLATE.segments(turns))) == turns


def test_turn_order_and_loss(spark):
    # Made-up conversations.
    rows = [(1, 1, "assistant", "</s> fine"), (1, 0, "user", "hi"), (2, 0, "assistant", "first"), (None, 0, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {r["conv_id"]: r["valid"] for r in format_chats(table).collect()} == {1: True, 2: False, None: False}
    digests = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in chat_digests(table).collect()}
    assert digests == {1: (2, len("</s> fine")), 2: (1, 5), None: (1, 0)}
    assert format_chats(table.limit(0)).count() == 0
