"""Allocate exact quotas to shards in pure Spark SQL, simulating a global shuffle without performing one.

After a random shuffle of all blocks, the per-source block counts in the first half of the shards
would follow the multivariate hypergeometric distribution. Sampling that vector and recursing into
both halves gives every shard a random composition while preserving each source's exact total.
"""

from pyspark.sql import DataFrame

from tierfold.frames import with_columns

# Number of tree levels a task expands before the nodes are repartitioned across the cluster.
LEVELS_PER_TASK = 6


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Distribute the ``blocks`` of each ``source_no`` across ``n_shards`` shards whose sizes differ by at most one.

    Returns ``shard``, ``source_no``, ``first_slot`` and ``blocks``. Each source's slots are numbered from 0,
    and the shard ranges cover them without overlap. Each tree node holds one entry per source.
    """
    nodes = quotas.filter("blocks > 0").selectExpr(
        "0L AS shard",
        f"{n_shards}L AS shards",
        "sum(blocks) AS total",
        "sort_array(collect_list(struct(source_no, 0L AS first_slot, blocks))) AS quotas",
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % LEVELS_PER_TASK == 0:
            nodes = nodes.repartition(
                min(2**level, n_shards // 2**LEVELS_PER_TASK + 1), "shard"
            )
    return nodes.selectExpr("shard", "inline(quotas)")


def hypergeometric(population: str, successes: str, draws: str, seed_sql: str) -> str:
    """Return SQL that samples the number of successes in ``draws`` draws without replacement, seeded by ``seed_sql``.

    Uses the Gumbel-max trick: iterate over the outcomes using the ratio of consecutive probabilities and
    keep the one with the highest log probability plus Gumbel noise. Outcomes far from the mean are
    skipped; by Hoeffding's bound, their total probability is below 1e-21.
    """
    mean = f"bigint(double({draws}) * {successes} / {population})"
    max_deviation = f"bigint(5 * sqrt(least({draws}, {successes})) + 2)"
    lower_bound = (
        f"greatest(0L, {draws} + {successes} - {population}, {mean} - {max_deviation})"
    )
    upper_bound = f"least({draws}, {successes}, {mean} + {max_deviation})"
    pmf_ratio = f"try_divide(({successes} - k + 1D) * ({draws} - k + 1), double(k) * ({population} - {successes} - {draws} + k))"
    gumbel_noise = (
        f"-ln(-ln((shiftrightunsigned(xxhash64({seed_sql}, k), 12) + 0.5D) / {2**52}))"
    )
    return f"""aggregate(
        sequence({lower_bound}, {upper_bound}),
        struct(double('-inf') AS lead, 0L AS outcome),
        (best, k) -> greatest(
            struct(best.lead - coalesce(ln({pmf_ratio}), 0D) AS lead, best.outcome AS outcome),
            struct({gumbel_noise} AS lead, k AS outcome))
    ).outcome"""


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node into its children. The left child samples each source in turn, conditioned on earlier draws."""
    draw_sql = hypergeometric(
        "urn.population",
        "quota.blocks",
        "urn.draws",
        f"{seed}L, shard, shards, quota.source_no",
    )
    left_total_sql = "CAST(total AS decimal(19)) * (shards DIV 2) DIV shards"
    with_left_totals = with_columns(
        nodes, left_shards="shards DIV 2", left_total=left_total_sql
    )
    # The inner ``transform`` only binds the draw to a variable so that it is evaluated once.
    sampled = with_columns(
        with_left_totals,
        taken=f"""aggregate(
            quotas,
            struct(total AS population, left_total AS draws, CAST(array() AS array<bigint>) AS taken),
            (urn, quota) -> transform(array({draw_sql}), outcome -> struct(
                urn.population - quota.blocks AS population,
                urn.draws - outcome AS draws,
                concat(urn.taken, array(outcome)) AS taken))[0]
        ).taken""",
    )

    def build_quotas_sql(first_slot: str, blocks: str) -> str:
        entry_sql = f"struct(quota.source_no AS source_no, {first_slot} AS first_slot, {blocks} AS blocks)"
        return f"filter(transform(quotas, (quota, i) -> {entry_sql}), quota -> quota.blocks > 0) AS quotas"

    left_sql = f"shard, left_shards AS shards, left_total AS total, {build_quotas_sql('quota.first_slot', 'taken[i]')}"
    right_sql = (
        "shard + left_shards AS shard, shards - left_shards AS shards, total - left_total AS total, "
        + build_quotas_sql("quota.first_slot + taken[i]", "quota.blocks - taken[i]")
    )
    return sampled.selectExpr(
        f"inline(array(struct({left_sql}), struct({right_sql})))"
    ).filter("shards > 0")
