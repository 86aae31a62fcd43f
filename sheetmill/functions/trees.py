"""Traverse a forest stored as an array of parent indices.

All traversals use pointer doubling: each iteration doubles how far up every node points. About
log2(n) iterations reach any depth without recursion, and terminate even if there are cycles.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    ceil,
    coalesce,
    concat,
    get,
    isnull,
    lit,
    log2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

_ROOT_SENTINEL = -1
_DANGLING_SENTINEL = -2
_MAX_POSITION = 2**31 - 1


def classify_nodes(parents: Column) -> Column:
    """Classify each node by where its ancestor chain ends.

    ``rooted``: at a node without a parent. ``dangling``: at an out-of-bounds index.
    ``cyclic``: in a cycle.
    """

    def init_pointer(parent: Column) -> Column:
        return (
            when(parent.isNull(), _ROOT_SENTINEL)
            .when(parent.between(0, _MAX_POSITION), parent.cast("int"))
            .otherwise(_DANGLING_SENTINEL)
        )

    def double_pointers(pointers: Column, _: Column) -> Column:
        def jump(pointer: Column) -> Column:
            return coalesce(
                when(pointer < 0, pointer),
                get(pointers, pointer),
                lit(_DANGLING_SENTINEL),
            )

        return when(array_max(pointers) < 0, pointers).otherwise(
            transform(pointers, jump)
        )

    def to_state(pointer: Column) -> Column:
        return (
            when(pointer == _ROOT_SENTINEL, "rooted")
            .when(pointer < 0, "dangling")
            .otherwise("cyclic")
        )

    pointers = aggregate(
        _iteration_range(parents), transform(parents, init_pointer), double_pointers
    )
    return transform(pointers, to_state)


def build_node_paths(
    parents: Column,
    states: Column,
    values: Column,
    combine: Callable[[Column, Column], Column],
) -> Column:
    """Combine ``values`` along the path from the root to each node. Unrooted nodes get null.

    ``values`` has one element per node, and ``combine(upper, lower)`` merges two path segments.
    """

    def make_segment(ancestor: Column, path: Column) -> Column:
        return struct(ancestor.alias("above"), path.alias("path"))

    def double_segments(segments: Column, _: Column) -> Column:
        def extend(lower: Column) -> Column:
            upper = segments[lower["above"]]
            merged = make_segment(upper["above"], combine(upper["path"], lower["path"]))
            return when(isnull(lower["above"]), lower).otherwise(merged)

        is_done = isnull(array_max(segments["above"]))
        return when(is_done, segments).otherwise(transform(segments, extend))

    segments = zip_with(
        parents,
        values,
        lambda parent, value: make_segment(parent.try_cast("int"), value),
    )
    return aggregate(
        _iteration_range(parents),
        _null_unless_rooted(segments, states),
        double_segments,
    )["path"]


def count_subtree_nodes(parents: Column, states: Column, is_counted: Column) -> Column:
    """Count the ``is_counted`` nodes in each node's subtree, inclusive. Unrooted nodes get null.

    An Euler tour enters a node, visits all its descendants, then exits it. The count is therefore
    the suffix sum at entry minus the suffix sum at exit. The tour is traversed as a linked list.
    """
    n_nodes = size(parents)
    entry_weights = transform(is_counted, lambda flag: flag.cast("bigint"))
    weights = concat(entry_weights, array_repeat(lit(0).cast("bigint"), n_nodes))
    tour_states = array_repeat(lit("rooted"), 2 * n_nodes)

    def to_subtree_counts(sums: Column) -> Column:
        exit_offset = shiftright(size(sums), 1)
        return transform(states, lambda _, i: sums[i] - sums[exit_offset + i])

    tour = _build_euler_tour(_null_unless_rooted(parents, states))
    suffix_sums = _bind_once(
        tour,
        lambda successors: build_node_paths(
            successors, tour_states, weights, operator.add
        ),
    )
    return _null_unless_rooted(_bind_once(suffix_sums, to_subtree_counts), states)


def _build_euler_tour(parents: Column) -> Column:
    """Return the successor of each Euler tour step. Step i enters node i, and step n + i exits it.

    With steps sorted by destination node, each is followed by the exit step of the child to enter
    next. If there is no such child, the tour exits the destination node.
    """

    def make_step(destination: Column, child: Column, step_index: Column) -> Column:
        return struct(
            destination.cast("int").alias("at"),
            child.alias("child"),
            step_index.alias("no"),
        )

    def build_successors(n_nodes: Column) -> Column:
        entry_steps = transform(parents, lambda _, i: make_step(i, lit(-1), i))
        exit_steps = transform(
            parents, lambda parent, i: make_step(parent, i, n_nodes + i)
        )

        def link_steps(steps: Column) -> Column:
            def link_step(step: Column, position: Column) -> Column:
                next_step = get(steps, position + 1)
                next_child = when(next_step["at"] == step["at"], next_step["child"])
                return struct(
                    step["no"], next_child.otherwise(n_nodes + step["at"]).alias("next")
                )

            return sort_array(transform(steps, link_step))["next"]

        return _bind_once(sort_array(concat(entry_steps, exit_steps)), link_steps)

    return _bind_once(size(parents), build_successors)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _null_unless_rooted(values: Column, states: Column) -> Column:
    return zip_with(values, states, lambda value, state: when(state == "rooted", value))


def _iteration_range(parents: Column) -> Column:
    """Return an array with one element per iteration needed for the deepest possible tree."""
    return array_repeat(lit(0), ceil(log2(size(parents) + 1)).cast("int"))
