"""First-order Markov chains over user paths that end in conversion or non-conversion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.numbers import ratio, sum_or_zero
from touchledger.models.absorption import BLOCK_STATES, solve_expected_rewards
from touchledger.operators.journeys import touch_struct
from touchledger.operators.paths import user_paths
from touchledger.operators.ranking import add_row_numbers
from touchledger.operators.timeline import NEAREST, later
from touchledger.sources.storage import materialize

_PANEL_COLUMNS = 256


def count_transitions(
    log: DataFrame, conversions: DataFrame, state: Sequence[str]
) -> DataFrame:
    """Count transitions from each ``source`` state to each ``target`` (null at the end of a path).

    ``starts`` counts the transitions that begin a path; ``wins`` counts those that end a
    converting path.
    """
    # Conversions are structs with a null state, so the next-event lookup stops at them.
    event = F.struct(touch_struct(*state).alias("state"))
    touches = user_paths(log, conversions, next=later(NEAREST, event)).rows
    target = F.col("next.state")
    return touches.groupBy(
        F.struct(*state).alias("source"), target.alias("target")
    ).agg(
        F.count("*").alias("steps"),
        F.count_if(F.col("step") == 1).alias("starts"),
        F.count_if(target.isNull() & F.col("converted")).alias("wins"),
    )


def _build_chain(
    log: DataFrame, conversions: DataFrame, state: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the states and the transition probabilities between their ids.

    Each state's ``id`` is zero-based, in descending order of touch count.
    """
    counts = materialize(count_transitions(log, conversions, state))
    totals = counts.groupBy(F.col("source").alias("state")).agg(
        F.sum("steps").alias("touches"),
        F.sum("starts").alias("starts"),
        F.sum("wins").alias("wins"),
    )
    states = materialize(
        add_row_numbers(totals, "id", [F.desc("touches"), "state"], start=0)
    )
    transitions = (
        counts.join(
            states.select("state", "id", "touches").toDF("source", "a", "touches"),
            "source",
        )
        .join(states.select("state", "id").toDF("target", "b"), "target")
        .select("a", "b", F.col("steps") / F.col("touches"))
    )
    return states, materialize(transitions.toDF("source", "target", "share"))


def _conversion_and_length_rewards(states: DataFrame) -> DataFrame:
    """Build panel 0: rewards whose expected sums are conversion probability and path length."""
    values = F.array(F.col("wins") / F.col("touches"), F.lit(1.0))
    return states.select(
        "id", F.lit(0).cast("bigint").alias("panel"), values.alias("values")
    )


def removal_effects(
    log: DataFrame, conversions: DataFrame, block_states: int = BLOCK_STATES
) -> DataFrame:
    """Compute each channel's removal effect and attributed conversions.

    The removal effect is the fraction of conversion probability lost without the channel. Removing
    it loses exactly the conversions that pass through it: the number of paths that reach it times
    its conversion probability. That path count is its touch count divided by the expected visits
    to the channel on a path starting there, which requires one reward column per channel.
    """
    states, transitions = _build_chain(log, conversions, ["channel"])
    num_channels, num_paths, num_conversions = states.agg(
        F.count("*"), F.sum("starts"), sum_or_zero("wins")
    ).first()
    width = min(num_channels + 1, _PANEL_COLUMNS)
    one_hot = F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda i: (i == F.col("id") % width).cast("double"),
    )
    visit_rewards = states.select("id", F.floor(F.col("id") / width) + 1, one_hot)
    rewards = _conversion_and_length_rewards(states).union(visit_rewards)
    num_panels = num_channels // width + 2
    expected_rewards = solve_expected_rewards(
        transitions, rewards, num_panels, block_states
    )

    is_conversion_panel = F.col("panel") == 0
    values = F.col("values")
    probability = F.max(F.when(is_conversion_panel, values[0]))
    expected_visits = F.max(
        F.when(~is_conversion_panel, values[(F.col("id") % width).cast("int")])
    )
    loss_per_touch = expected_rewards.groupBy("id").agg(
        (probability / expected_visits).alias("lost")
    )
    losses = states.join(loss_per_touch, "id").withColumn(
        "lost", F.col("lost") * F.col("touches")
    )
    return losses.select(
        "state.channel",
        F.lit(num_conversions / (num_paths or 1)).alias("base_probability"),
        ratio("lost", F.lit(num_conversions)).alias("removal_effect"),
        (num_conversions * ratio("lost", losses.agg(F.sum("lost")).scalar())).alias(
            "attributed_conversions"
        ),
    )


def conversion_outlook(
    log: DataFrame,
    conversions: DataFrame,
    state: Sequence[str] = ("channel", "campaign"),
    block_states: int = BLOCK_STATES,
) -> DataFrame:
    """Compute each state's conversion probability and expected touches until the path ends."""
    states, transitions = _build_chain(log, conversions, state)
    expected_rewards = solve_expected_rewards(
        transitions, _conversion_and_length_rewards(states), block_states=block_states
    )
    return states.join(expected_rewards, "id").select(
        "state.*",
        "touches",
        F.least(F.abs(F.col("values")[0]), F.lit(1.0)).alias("conversion_probability"),
        F.col("values")[1].alias("expected_touches"),
    )
