"""Distributed blocked Gibbs sampler for a hierarchical Pitman-Yor model. No restaurant has to fit in a single task.

Terminology follows the Chinese restaurant franchise: each context has a *restaurant*, and a *dish* is a word in that
restaurant. Each table of a dish contributes one customer to its parent dish, which has the same word and drops the
first word of the context. This continues up to the *root*, the restaurant of the empty context. Dishes are partitioned
by their last two words, which co-locates each dish with its parent and avoids skew from frequent contexts.

Conditional on an auxiliary gamma variable per restaurant (its *scale*) and a sample of its parent's distribution, the
seating arrangements of all dishes are independent (Pitman and Yor, 1997, proposition 21). Each sweep resamples the root
seating, samples distributions in a downward pass to the longest contexts, then resamples each level's seating in an
upward pass. Only per-restaurant and per-word aggregates are shuffled. Singleton dishes always have exactly one table
and are not resampled. Each step is materialised and seeded by its step number, so task retries are deterministic.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
from numpy.random import Generator, default_rng
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.llm import arrays, blocks
from cdcflow.llm.blocks import (
    BLOCK_SCHEMA,
    PARCEL_SCHEMA,
    Block,
    Columns,
    Interim,
    ShuffleMessages,
)
from cdcflow.llm.seating import sample_table_counts, sample_empty_table_mass

SCORE = np.dtype([("score", "f4")])
_CONTEXT = np.dtype([("key", "u8"), ("singles", "u4"), ("is_busy", "?")])
_ROLE = np.dtype([("singles", "i8"), ("owns", "?")])
_SENT_UP = np.dtype([("rank", "u4"), ("customers", "i8")])
_WORD_DRAW = np.dtype([("share", "f4"), ("predicted", "f4")])
_DRAW = np.dtype([("value", "f8")])
_ReceivedRecords = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PitmanYorConfig:
    """Settings for the n-gram ``order``, context and root priors, Gibbs sweeps and task sizes."""

    order: int = 2
    discount: float = 0.8
    strength: float = 10.0
    parent_discount: float = 0.6
    parent_strength: float = 10.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0
    block_bytes: int = 6 << 20
    shard_tokens: int = 2_500_000

    def __post_init__(self) -> None:
        if self.order < 2 or self.samples < 1 or self.burn_in < 0:
            raise ValueError(
                "A model needs an order of 2 or more, at least one sample and no negative burn-in"
            )
        priors = (self.discount, self.strength), (
            self.parent_discount,
            self.parent_strength,
        )
        if not all(0 < discount < 1 and strength > 0 for discount, strength in priors):
            raise ValueError(
                "Discounts must lie between 0 and 1, and strengths above 0"
            )

    @property
    def gram_type(self) -> np.dtype:
        """Dtype for an n-gram's word ids and count. Each id packs a bucket (high 32 bits) and a rank in it (low 32)."""
        return np.dtype([("words", "u8", (self.order,)), ("count", "u4")])

    def seats_type(self, *first: tuple[str, str]) -> np.dtype:
        """Return the dtype for a restaurant's per-sample customer and table counts, after any ``first`` fields."""
        return np.dtype(
            [
                *first,
                ("customers", "f4", (self.samples,)),
                ("tables", "f4", (self.samples,)),
            ]
        )


class _DishHierarchy(NamedTuple):
    """A shard's dishes by level, shortest contexts first. ``parent`` indexes the dishes followed by the root words."""

    words: np.ndarray
    keys: np.ndarray
    offsets: np.ndarray
    restaurant: np.ndarray
    parent: np.ndarray
    counts: np.ndarray


def distinct_pairs(
    firsts: np.ndarray, seconds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs of two index columns, and the inverse index mapping each row to its pair."""
    low_bits = int(seconds.max()).bit_length()
    row_bits = len(firsts).bit_length()
    pairs = firsts.astype(np.int64)
    pairs <<= low_bits
    pairs |= seconds
    if int(firsts.max()).bit_length() + low_bits + row_bits < 64:
        # Packing row numbers into the low bits and sorting in place is several times faster than argsort.
        pairs <<= row_bits
        pairs |= np.arange(len(pairs), dtype=np.int32)
        pairs.sort()
        sort_idx = pairs.astype(np.int32) & (1 << row_bits) - 1
        pairs >>= row_bits
    else:
        sort_idx = np.argsort(pairs)
        pairs = pairs[sort_idx]
    is_new = np.append(True, pairs[1:] != pairs[:-1])
    inverse = np.empty(len(pairs), np.int32)
    inverse[sort_idx], unique_pairs = np.cumsum(
        is_new, dtype=np.int32
    ) - 1, pairs.compress(is_new)
    return unique_pairs >> low_bits, unique_pairs & (1 << low_bits) - 1, inverse


def _merge_ngrams(grams: np.ndarray) -> tuple[_DishHierarchy, np.ndarray]:
    """Aggregate a shard's n-grams into a dish hierarchy and return it with each n-gram's index in the deepest level."""
    words, word_idx = arrays.distinct(grams["words"].T.ravel())
    *contexts, inverse = word_idx.reshape(-1, len(grams))
    keys = [np.ones(1, np.uint64)]
    context_idx = np.zeros(len(words), np.int32)
    sizes = []
    parents = []
    counts = []
    for context in reversed(contexts):
        first, parent, inverse = distinct_pairs(context, inverse)
        # This sort order makes each restaurant's dishes contiguous.
        runs = arrays.run_offsets(first, context_idx[parent])
        keys.append(
            arrays.mix64(
                keys[-1][context_idx[parent[runs[:-1]]]] * arrays.GOLDEN
                + words[first[runs[:-1]]]
            )
        )
        sizes.append(np.diff(runs))
        context_idx = np.arange(len(runs) - 1, dtype=np.int32).repeat(sizes[-1])
        parents.append(parent)
        counts.append(arrays.weighted_bincount(inverse, grams["count"], len(parent)))
    offsets = arrays.sizes_to_offsets([len(level) for level in parents])
    for parent, first in zip(parents, [offsets[-1], *offsets[:-2]], strict=True):
        parent += first
    keys, restaurants = np.unique(np.concatenate(keys[1:]), return_inverse=True)
    restaurant = restaurants.repeat(np.concatenate(sizes))
    return (
        _DishHierarchy(
            words,
            keys,
            offsets,
            restaurant,
            np.concatenate(parents),
            np.concatenate(counts),
        ),
        inverse,
    )


def _get_level_slice(state: Block, level: int) -> slice:
    return slice(*state["offsets"][level : level + 2])


def _get_level_restaurants(state: Block, level: int | None) -> np.ndarray | slice:
    return (
        slice(None)
        if level is None
        else np.unique(state["restaurant"][_get_level_slice(state, level)])
    )


def _count_customers(state: Block, tables: np.ndarray) -> np.ndarray:
    """Return the customer count of each dish, followed by the shard's contribution to each root word's count."""
    return state["fixed"] + arrays.weighted_bincount(
        state["parent"], tables, len(state["fixed"])
    )


def _sum_by_restaurant(state: Block, values: np.ndarray) -> np.ndarray:
    return np.bincount(
        state["restaurant"], values[: len(state["restaurant"])], len(state["keys"])
    )


def _init_shard(shard: int, grams: np.ndarray, senders: np.ndarray) -> Columns:
    """Build a shard's state: all restaurants and the repeated dishes. ``is_busy`` flags restaurants that have any."""
    hierarchy, _ = _merge_ngrams(grams)
    is_singleton = hierarchy.counts == 1
    is_repeated = hierarchy.counts > 1
    leaves = slice(*hierarchy.offsets[-2:])
    keep_mask = np.append(is_repeated, np.ones(len(hierarchy.words), bool))
    fixed_customers = np.bincount(
        hierarchy.parent[is_singleton], minlength=len(keep_mask)
    )
    fixed_customers[leaves] = hierarchy.counts[leaves]
    has_repeated = (
        np.bincount(hierarchy.restaurant[is_repeated], minlength=len(hierarchy.keys))
        > 0
    )
    state = {
        "words": hierarchy.words,
        "keys": hierarchy.keys,
        "singles": np.bincount(
            hierarchy.restaurant[is_singleton], minlength=len(hierarchy.keys)
        ),
        "is_busy": has_repeated,
        "offsets": arrays.sizes_to_offsets(is_repeated)[hierarchy.offsets],
        "restaurant": np.cumsum(has_repeated, dtype=np.int32)[
            hierarchy.restaurant[is_repeated]
        ]
        - 1,
        "parent": np.cumsum(keep_mask, dtype=np.int32)[hierarchy.parent[is_repeated]]
        - 1,
        "fixed": fixed_customers[keep_mask],
    }
    return blocks.pack(shard, state)


def _send_contexts(shard: int, state: Block, buckets: int) -> Columns:
    contexts = blocks.records(
        _CONTEXT, key=state["keys"], singles=state["singles"], is_busy=state["is_busy"]
    )
    return blocks.send(shard, blocks.assign_buckets(state["keys"], buckets), contexts)


def _assign_restaurant_owners(
    bucket: int, contexts: np.ndarray, senders: np.ndarray
) -> Columns:
    """Pick each restaurant's owner from the shards with its repeated dishes. Only the owner counts its singletons."""
    keys, inverse = arrays.distinct(contexts["key"])
    singletons = arrays.weighted_bincount(inverse, contexts["singles"], len(keys))
    inverse = inverse[contexts["is_busy"]]
    is_owner = np.zeros(len(inverse), bool)
    is_owner[np.unique(inverse, return_index=True)[1]] = True
    roles = blocks.records(_ROLE, singles=singletons[inverse] * is_owner, owns=is_owner)
    return blocks.send(bucket, senders[contexts["is_busy"]], roles)


def _init_seating(
    state: Block, model: PitmanYorConfig, rng: Generator, roles: np.ndarray
) -> None:
    state.update(
        keys=state["keys"][state.pop("is_busy")],
        singles=roles["singles"],
        owns=roles["owns"],
    )
    state.update(
        sampled_tables=np.empty(0, np.int64), sampled_words=np.empty(0, np.float32)
    )
    state["tables"] = np.zeros(len(state["parent"]), np.int64)
    for level in reversed(range(model.order - 1)):
        dishes = _get_level_slice(state, level)
        state["tables"][dishes] = np.round(
            _count_customers(state, state["tables"])[dishes] ** model.discount
        )


def _send_root_counts(shard: int, state: Block) -> Columns:
    customers = _count_customers(state, state["tables"])[len(state["tables"]) :]
    root_counts = blocks.records(
        _SENT_UP, rank=state["words"].astype(np.uint32), customers=customers
    )
    return blocks.send(
        shard, (state["words"] >> np.uint64(32)).astype(np.int64), root_counts
    )


def _sample_root_seating(
    bucket: int,
    sent: np.ndarray,
    senders: np.ndarray,
    model: PitmanYorConfig,
    step: int,
    weight: float,
) -> Columns:
    customers = arrays.weighted_bincount(sent["rank"], sent["customers"], 0)
    rng = default_rng([model.seed, step, bucket])
    tables = sample_table_counts(
        customers, np.full(len(customers), weight), model.parent_discount, rng
    )
    root_seating = {
        "ranks": sent["rank"],
        "senders": senders,
        "own": customers - model.parent_discount * tables,
    }
    return blocks.pack(bucket, root_seating, tables.sum())


def _sample_root_masses(
    bucket: int, seated: Block, model: PitmanYorConfig, step: int, weight: float
) -> np.ndarray:
    rng = default_rng([model.seed, step, bucket])
    return rng.gamma(seated["own"]) + sample_empty_table_mass(
        (seated["own"] > 0) * weight, model.parent_discount, rng
    )


def _total_mass(seated: DataFrame, masses: Callable[[int, Block], np.ndarray]) -> float:
    sums_df = blocks.map_blocks(
        seated, lambda bucket, own: {"mass": [masses(bucket, own).sum()]}, "mass double"
    )
    return sums_df.agg(F.sum("mass")).collect()[0][0] or 0.0


def _compute_dish_weights(state: Block, dishes: slice) -> np.ndarray:
    return (
        state["scale"][state["restaurant"][dishes]]
        * state["share"][state["parent"][dishes]]
    )


def _resample_seating(
    state: Block, model: PitmanYorConfig, rng: Generator, level: int
) -> None:
    dishes = _get_level_slice(state, level)
    customers = _count_customers(state, state["tables"])[dishes]
    state["tables"][dishes] = sample_table_counts(
        customers, _compute_dish_weights(state, dishes), model.discount, rng
    )
    if level == 0:
        del state["scale"], state["share"]


def _run_downward_step(
    state: Block, model: PitmanYorConfig, rng: Generator, level: int
) -> None:
    """Sample the masses of a level's dishes, or resample their seating at the deepest level."""
    if level == model.order - 2:
        _resample_seating(state, model, rng, level)
    else:
        dishes = _get_level_slice(state, level)
        discounted = (
            _count_customers(state, state["tables"])[dishes]
            - model.discount * state["tables"][dishes]
        )
        state["share"][dishes] = rng.gamma(discounted) + sample_empty_table_mass(
            _compute_dish_weights(state, dishes), model.discount, rng
        )


def _start_downward_pass(
    state: Block,
    model: PitmanYorConfig,
    rng: Generator,
    words: np.ndarray,
    *scales: np.ndarray,
    is_sample: bool,
) -> None:
    """Record the current seating if ``is_sample`` is set, then start a downward pass if ``scales`` are given."""
    if is_sample:
        state["sampled_tables"] = np.append(state["sampled_tables"], state["tables"])
        state["sampled_words"] = np.append(state["sampled_words"], words["predicted"])
    if scales:
        state.update(
            scale=scales[0]["value"],
            share=np.append(np.zeros(len(state["tables"])), words["share"]),
        )
        _run_downward_step(state, model, rng, 0)


def _sum_tables(state: Block) -> list[np.ndarray]:
    return [state["singles"] + _sum_by_restaurant(state, state["tables"])]


def _sample_scale(
    model: PitmanYorConfig, rng: Generator, tables: np.ndarray
) -> np.ndarray:
    return model.discount * rng.gamma(model.strength / model.discount + tables)


def _sum_masses(state: Block) -> list[np.ndarray]:
    residual_prob = state["owns"] - _sum_by_restaurant(
        state, state["share"][state["parent"]]
    )
    return [
        _sum_by_restaurant(state, state["share"]),
        state["singles"],
        state["scale"] * residual_prob,
    ]


def _sample_total_mass(
    model: PitmanYorConfig,
    rng: Generator,
    own: np.ndarray,
    singles: np.ndarray,
    rest: np.ndarray,
) -> np.ndarray:
    """Sample each restaurant's total mass: repeated dishes, singletons and the empty tables of all other words."""
    return (
        own
        + rng.gamma((1 - model.discount) * singles)
        + sample_empty_table_mass(np.maximum(rest, 0), model.discount, rng)
    )


def _normalise_and_descend(
    state: Block, model: PitmanYorConfig, rng: Generator, masses: np.ndarray, level: int
) -> None:
    dishes = _get_level_slice(state, level)
    totals = np.ones(len(state["keys"]))
    totals[_get_level_restaurants(state, level)] = masses["value"]
    state["share"][dishes] /= totals[state["restaurant"][dishes]]
    state["scale"] /= totals**model.discount
    _run_downward_step(state, model, rng, level + 1)


def _sum_customers(state: Block) -> list[np.ndarray]:
    return [
        state["singles"]
        + _sum_by_restaurant(state, _count_customers(state, state["tables"]))
    ]


def _sample_scale_multiplier(
    model: PitmanYorConfig, rng: Generator, customers: np.ndarray
) -> np.ndarray:
    """Sample the factor that converts a normalised distribution's scale to the scale for seating ``customers``."""
    return rng.gamma(model.strength + customers) ** model.discount


def _run_upward_step(
    state: Block, model: PitmanYorConfig, rng: Generator, growth: np.ndarray, level: int
) -> None:
    state["scale"][_get_level_restaurants(state, level)] *= growth["value"]
    _resample_seating(state, model, rng, level)


def _send_seating_counts(
    shard: int, state: Block, model: PitmanYorConfig, buckets: int
) -> Columns:
    samples = np.split(state["sampled_tables"], model.samples)
    counts = blocks.records(
        model.seats_type(("key", "u8")),
        key=state["keys"],
        customers=np.column_stack(
            [
                _sum_by_restaurant(state, _count_customers(state, tables))
                for tables in samples
            ]
        ),
        tables=np.column_stack(
            [_sum_by_restaurant(state, tables) for tables in samples]
        ),
    )
    return blocks.send(shard, blocks.assign_buckets(state["keys"], buckets), counts)


def _aggregate_seating_counts(
    bucket: int,
    _: Block,
    asked: _ReceivedRecords,
    sampled: _ReceivedRecords,
    model: PitmanYorConfig,
) -> Columns:
    keys, inverse = arrays.distinct(asked[0]["key"])
    counts = np.empty(len(keys), model.seats_type())
    key_idx = np.searchsorted(keys, sampled[0]["key"])
    singletons = np.bincount(inverse, asked[0]["singles"])
    for name in counts.dtype.names:
        counts[name] = np.column_stack(
            [
                singletons + np.bincount(key_idx, sums, len(keys))
                for sums in sampled[0][name].T
            ]
        )
    return blocks.send(bucket, asked[1], counts.take(inverse))


def _predict_log_probs(
    shard: int,
    state: Block,
    grams: _ReceivedRecords,
    counted: _ReceivedRecords,
    model: PitmanYorConfig,
) -> Columns:
    """Score each n-gram as the log10 of its mean predictive probability across samples, and reply to its sender."""
    (hierarchy, inverse), counts = _merge_ngrams(grams[0]), counted[0]
    levels = [slice(*bounds) for bounds in pairwise(hierarchy.offsets)]
    tables = np.minimum(hierarchy.counts, 1)
    probs = np.empty(len(tables) + len(hierarchy.words))
    prob_sum = 0.0
    repeated = np.flatnonzero(hierarchy.counts > 1)
    samples = zip(
        *(
            np.split(state[name], model.samples)
            for name in ("sampled_tables", "sampled_words")
        ),
        strict=True,
    )
    for sample_idx, (sampled_tables, root_probs) in enumerate(samples):
        tables[repeated], probs[len(tables) :] = sampled_tables, root_probs
        denominator = model.strength + counts["customers"][:, sample_idx]
        backoff = model.strength + model.discount * counts["tables"][:, sample_idx]
        for dishes in levels:
            customers = (
                hierarchy.counts
                if dishes == levels[-1]
                else arrays.weighted_bincount(hierarchy.parent, tables, len(probs))
            )
            discounted = customers[dishes] - model.discount * tables[dishes]
            restaurant = hierarchy.restaurant[dishes]
            probs[dishes] = (
                discounted + backoff[restaurant] * probs[hierarchy.parent[dishes]]
            ) / denominator[restaurant]
        prob_sum += probs[levels[-1]]
    return blocks.send(
        shard,
        grams[1],
        blocks.records(SCORE, score=np.log10(prob_sum / model.samples)[inverse]),
    )


class RestaurantFranchise:
    """Materialised seating state for the training counts in ``grams``, partitioned across ``shards``."""

    def __init__(
        self,
        grams: ShuffleMessages,
        shards: int,
        vocabulary: int,
        model: PitmanYorConfig,
    ):
        self._grams = grams
        self._buckets = shards
        self._base = 1 / (vocabulary + 1)
        self._model = model
        self._steps = count(1)
        self._rng = default_rng(model.seed)
        self._opened = self._state = Interim(
            blocks.by_bucket(grams, _init_shard, BLOCK_SCHEMA)
        )
        send_fn = partial(_send_contexts, buckets=shards)
        self._contexts = ShuffleMessages(
            blocks.map_blocks(self._opened.rows, send_fn, PARCEL_SCHEMA),
            _CONTEXT,
            shards,
        )
        roles = ShuffleMessages(
            blocks.by_bucket(self._contexts, _assign_restaurant_owners, PARCEL_SCHEMA),
            _ROLE,
            shards,
        )
        self._update(_init_seating, roles)
        self._root_scale = self._draw_root_scale(vocabulary)
        self._root_mass = None

    def _update(
        self, update_fn: Callable[..., None], *messages: ShuffleMessages
    ) -> None:
        """Apply ``update_fn(state, model, rng, *records)`` to every shard and materialise the new state."""
        model = self._model
        step = next(self._steps)
        previous_state = self._state

        def update_shard(
            shard: int, state: Block, *received: _ReceivedRecords
        ) -> Columns:
            update_fn(
                state,
                model,
                default_rng([model.seed, step, shard]),
                *[records for records, _ in received],
            )
            return blocks.pack(
                shard,
                state,
                _count_customers(state, state["tables"])[len(state["tables"]) :].sum(),
            )

        self._state = Interim(
            blocks.visit(previous_state.rows, update_shard, BLOCK_SCHEMA, *messages)
        )
        if previous_state is not self._opened:
            previous_state.discard()

    def _pool(
        self,
        level: int | None,
        terms: Callable[[Block], list],
        width: int,
        sample_fn: Callable,
    ) -> ShuffleMessages:
        """Sum ``width`` terms across shards and sample once per restaurant in ``level`` (all levels if ``None``)."""
        model = self._model
        step = next(self._steps)
        buckets = self._buckets
        dtype = np.dtype([("key", "u8"), ("terms", "f8", (width,))])

        def send_partial_sums(shard: int, state: Block) -> Columns:
            partial_sums = blocks.records(
                dtype, key=state["keys"], terms=np.column_stack(terms(state))
            )
            partial_sums = partial_sums[_get_level_restaurants(state, level)]
            return blocks.send(
                shard, blocks.assign_buckets(partial_sums["key"], buckets), partial_sums
            )

        def aggregate_and_sample(
            bucket: int, asked: np.ndarray, senders: np.ndarray
        ) -> Columns:
            _, inverse = arrays.distinct(asked["key"])
            sums = [np.bincount(inverse, term) for term in asked["terms"].T]
            draws = sample_fn(model, default_rng([model.seed, step, bucket]), *sums)
            return blocks.send(
                bucket, senders, blocks.records(_DRAW, value=draws[inverse])
            )

        requests = ShuffleMessages(
            blocks.map_blocks(self._state.rows, send_partial_sums, PARCEL_SCHEMA),
            dtype,
            buckets,
        )
        return ShuffleMessages(
            blocks.by_bucket(requests, aggregate_and_sample, PARCEL_SCHEMA),
            _DRAW,
            buckets,
        )

    def _draw_root_scale(self, tables: int) -> float:
        discount = self._model.parent_discount
        return discount * self._rng.gamma(
            self._model.parent_strength / discount + tables
        )

    def _reseat_root(self) -> tuple[Interim, ShuffleMessages]:
        """Resample the root seating and return it with each shard's sampled and predictive word probabilities."""
        model = self._model
        base_prob = self._base
        customers = blocks.total_weight(self._state.rows)
        discount = model.parent_discount
        strength = model.parent_strength
        if self._root_mass:
            self._root_scale *= (
                self._rng.gamma(strength + customers) / self._root_mass
            ) ** discount
        root_counts = ShuffleMessages(
            blocks.map_blocks(self._state.rows, _send_root_counts, PARCEL_SCHEMA),
            _SENT_UP,
            self._buckets,
        )
        seating_fn = partial(
            _sample_root_seating,
            model=model,
            step=next(self._steps),
            weight=self._root_scale * base_prob,
        )
        root_seating = Interim(blocks.by_bucket(root_counts, seating_fn, BLOCK_SCHEMA))
        tables = blocks.total_weight(root_seating.rows)
        logging.getLogger(__name__).info(
            "The root seats %d customers at %d tables", customers, tables
        )

        self._root_scale = self._draw_root_scale(tables)
        mass_fn = partial(
            _sample_root_masses,
            model=model,
            step=next(self._steps),
            weight=self._root_scale * base_prob,
        )
        (oov_mass,) = sample_empty_table_mass(
            np.array([self._root_scale * base_prob]), discount, self._rng
        )
        self._root_mass = total_mass = oov_mass + _total_mass(
            root_seating.rows, mass_fn
        )

        def send_word_probs(bucket: int, own: Block) -> Columns:
            predictive_probs = (
                own["own"] + (strength + discount * tables) * base_prob
            ) / (strength + customers)
            draws = blocks.records(
                _WORD_DRAW,
                share=mass_fn(bucket, own) / total_mass,
                predicted=predictive_probs,
            )
            return blocks.send(bucket, own["senders"], draws.take(own["ranks"]))

        return root_seating, ShuffleMessages(
            blocks.map_blocks(root_seating.rows, send_word_probs, PARCEL_SCHEMA),
            _WORD_DRAW,
            self._buckets,
        )

    def _sweep(self, is_sample: bool, is_last: bool) -> None:
        root_seating, word_probs = self._reseat_root()
        scales = [] if is_last else [self._pool(None, _sum_tables, 1, _sample_scale)]
        self._update(
            partial(_start_downward_pass, is_sample=is_sample), word_probs, *scales
        )
        root_seating.discard()
        inner_levels = range(0 if is_last else self._model.order - 2)
        for level in inner_levels:
            self._update(
                partial(_normalise_and_descend, level=level),
                self._pool(level, _sum_masses, 3, _sample_total_mass),
            )
        for level in reversed(inner_levels):
            self._update(
                partial(_run_upward_step, level=level),
                self._pool(level, _sum_customers, 1, _sample_scale_multiplier),
            )

    def scores(self) -> Interim:
        """Run the Gibbs sweeps, return a ``SCORE`` record for every n-gram, and discard the seating state.

        Root customer and table counts are logged for each sweep; they plateau once the chain has converged.
        """
        model = self._model
        num_sweeps = self._model.burn_in + self._model.samples
        for sweep in range(num_sweeps):
            self._sweep(sweep >= model.burn_in, sweep + 1 == num_sweeps)
        state_df = self._state.rows
        send_fn = partial(_send_seating_counts, model=model, buckets=self._buckets)
        sampled = ShuffleMessages(
            blocks.map_blocks(state_df, send_fn, PARCEL_SCHEMA),
            model.seats_type(("key", "u8")),
            self._buckets,
        )
        aggregate_fn = partial(_aggregate_seating_counts, model=model)
        counts = Interim(
            blocks.visit(
                state_df.limit(0), aggregate_fn, PARCEL_SCHEMA, self._contexts, sampled
            )
        )
        messages = self._grams, ShuffleMessages(
            counts.rows, model.seats_type(), self._buckets
        )
        scores = Interim(
            blocks.visit(
                state_df,
                partial(_predict_log_probs, model=model),
                PARCEL_SCHEMA,
                *messages,
            )
        )
        for interim in (self._opened, self._state, counts):
            interim.discard()
        return scores
