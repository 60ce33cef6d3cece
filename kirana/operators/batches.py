"""Applying order batches all or nothing, in arrival order.

A batch is the incoming order rows and line rows sharing a ``batch_id``.
Batches are taken by their earliest ``received_at`` (then ``batch_id``), each
checked against the state left by the batches applied before it: an applied
batch adds its orders and lines and takes its quantities from stock; a refused
batch changes nothing and is reported with its violations.

Most rules depend on the batch alone and are checked for all batches in one
distributed pass.  Only four things couple a batch to earlier batches: an
order id another batch also adds, an item id another batch also adds, a line
whose order is added by another batch, and stock.  Instead of a sequential
loop, the decision runs in rounds over all batches at once.  In each round,
every undecided batch gets two bounds from the decided ones: the state if all
undecided earlier batches were refused, and the state if they were all
applied.  A batch that passes under both bounds is applied; one that fails
under the bound that favours it is refused; the rest wait for the next round.
The earliest undecided batch always has no undecided predecessor, so every
round decides at least one batch, and in practice almost all of them are
decided in the first rounds.  A later round reads only what concerns the keys that
undecided batches still touch.  Running stock per product is a chunked running
sum, so the hot product is spread over many tasks; the statuses are written
out every round, which cuts the lineage.  A last exact pass computes the
violations of the refused batches against the state at their turn and checks
that no applied batch breaks a rule.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.operators.changes import subtract_by_key
from kirana.operators.constraints import any_null, flag_in_parent, flag_repeated
from kirana.operators.sequencing import dense_positions, exclusive_running_sums
from kirana.sources.tables import ORDER_STATUSES, PURCHASE_LINES, PURCHASES

# Rule names reported for a refused batch.
ORDER_RULES = ("order_not_null", "customer", "status", "total", "order_key")
LINE_RULES = ("line_not_null", "line_key", "line_order", "product", "quantity", "price", "discount")
STOCK_RULE = "stock"
ALL_RULES = ORDER_RULES + LINE_RULES + (STOCK_RULE,)


@dataclass
class ShopState:
    """The tables a batch is checked against and applied to."""
    buyers: DataFrame
    purchases: DataFrame
    purchase_lines: DataFrame
    products: DataFrame


@dataclass
class BatchRun:
    decisions: DataFrame      # batch_id, applied, orders_added, lines_added, units_taken
    violations: DataFrame     # batch_id, rule, rows (refused batches only)
    purchases: DataFrame      # new tables after all applied batches
    purchase_lines: DataFrame
    products: DataFrame
    rounds: int
    shortfalls: DataFrame     # batch_id, product_id, batch_quantity, stock_left: what refused batches lacked


def _any(cols) -> F.Column:
    return reduce(lambda a, b: a | b, cols, F.lit(False))


class _Run:
    def __init__(self, work_dir: str, chunk_rows: int):
        self.work_dir = work_dir.rstrip("/")
        self.chunk_rows = chunk_rows
        self.has_order_events = True
        self.has_item_events = True

    def running(self, events: DataFrame, key: str, values: dict) -> DataFrame:
        return exclusive_running_sums(events, key, "pos", values, self.chunk_rows)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under the run folder and read it back (cuts the lineage)."""
        path = f"{self.work_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)


def apply_order_batches(order_rows: DataFrame, line_rows: DataFrame, state: ShopState, work_dir: str,
                        chunk_rows: int = 100_000) -> BatchRun:
    run = _Run(work_dir, chunk_rows)

    firsts = (order_rows.select("batch_id", "received_at").unionByName(line_rows.select("batch_id", "received_at"))
              .groupBy("batch_id").agg(F.min("received_at").alias("first_at")))
    positions = run.save(dense_positions(firsts, ["first_at", "batch_id"]).select("batch_id", "pos"), "positions")

    # Each flag reads the incoming rows again, so these are written out with their positions first.
    order_rows = run.save(order_rows.join(positions, "batch_id"), "incoming-orders")
    line_rows = run.save(line_rows.join(positions, "batch_id"), "incoming-lines")
    # Orders and lines both ask for known orders; the table of all orders is read once for both.
    asked = order_rows.select("order_id").unionByName(line_rows.select("order_id")).distinct()
    known = run.save(state.purchases.select("order_id").join(asked, "order_id", "left_semi").distinct(), "known-orders")
    checked = replace(state, purchases=known)
    orders = run.save(_flag_orders(order_rows, checked), "orders")
    lines = run.save(_flag_lines(line_rows, orders, checked), "lines")
    static_bad = _any([F.col(r) > 0 for r in _STATIC_RULES])
    static = run.save(_static_counts(orders.select("batch_id", "pos").unionByName(lines.select("batch_id", "pos"))
                                     .distinct(), orders, lines)
                      .withColumn("s", F.when(static_bad, F.lit(0)).cast("int")), "static")
    summary = static.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("s").isNull()).alias("unknown")).first()
    unknown = summary["unknown"]

    order_events, item_events, demand = events = _coupling_events(run, orders, lines, state)
    run.has_order_events = not order_events.isEmpty()
    run.has_item_events = not item_events.isEmpty()

    status = static.select("batch_id", "pos", "s")
    rounds = 0
    while unknown > 0:
        rounds += 1
        verdict = _bounds(run, status, *events)
        decided = status.join(verdict, "batch_id", "left").select(
            "batch_id", "pos",
            F.coalesce(F.col("s"), F.when(F.col("bad"), F.lit(0)).when(F.col("ok"), F.lit(1))).cast("int").alias("s"))
        status = run.save(decided, f"status-{rounds}")
        left = status.where(F.col("s").isNull()).count()
        if left >= unknown:
            raise RuntimeError("batch decisions made no progress; inputs break an ordering assumption")
        unknown = left
        if unknown:
            events = _still_open(run, status, events, rounds)

    shortfalls = run.save(_shortfalls(run, status, demand), "shortfalls")
    violations = run.save(_exact_violations(run, status, static, orders, lines, order_events, item_events,
                                            shortfalls), "violations")
    inconsistent = violations.join(status.where("s = 1"), "batch_id", "left_semi").count()
    if inconsistent:
        raise RuntimeError(f"{inconsistent} violations found in applied batches")

    applied = status.where("s = 1").select("batch_id")
    return _outputs(status, applied, orders, lines, state, violations, rounds, shortfalls)


# ---------------------------------------------------------------- static rules

_STATIC_RULES = ("order_not_null", "customer", "status", "total", "order_key_static",
                 "line_not_null", "line_key_static", "product", "quantity", "price", "discount")


def _flag_orders(o: DataFrame, state: ShopState) -> DataFrame:
    o = flag_in_parent(o, F.col("customer_id"), state.buyers, F.col("customer_id"), "_known")
    o = flag_in_parent(o, F.col("order_id"), state.purchases, F.col("order_id"), "_in_state")
    o = flag_repeated(o, [F.col("batch_id"), F.col("order_id")], "_twice")
    return o.select(
        "batch_id", "pos", *PURCHASES.column_names,
        any_null(PURCHASES.required).alias("order_not_null"),
        (F.col("customer_id").isNotNull() & ~F.col("_known")).alias("customer"),
        F.coalesce(~F.col("status").isin(*ORDER_STATUSES), F.lit(False)).alias("status_bad"),
        F.coalesce(F.col("total_amount") < 0, F.lit(False)).alias("total"),
        (F.col("_in_state") | F.col("_twice")).alias("order_key_static"))


def _flag_lines(lrows: DataFrame, orders: DataFrame, state: ShopState) -> DataFrame:
    l = flag_in_parent(lrows, F.col("item_id"), state.purchase_lines, F.col("item_id"), "_item_in_state")
    l = flag_repeated(l, [F.col("batch_id"), F.col("item_id")], "_item_twice")
    l = flag_in_parent(l, F.col("product_id"), state.products, F.col("product_id"), "_known_product")
    l = flag_in_parent(l, F.col("order_id"), state.purchases, F.col("order_id"), "_order_in_state")
    own = (orders.where(F.col("order_id").isNotNull()).select("batch_id", "order_id").distinct()
           .withColumn("_order_in_batch", F.lit(True)))
    l = l.join(own, ["batch_id", "order_id"], "left")
    return l.select(
        "batch_id", "pos", *PURCHASE_LINES.column_names,
        any_null(PURCHASE_LINES.required).alias("line_not_null"),
        (F.col("_item_in_state") | F.col("_item_twice")).alias("line_key_static"),
        (F.col("product_id").isNotNull() & ~F.col("_known_product")).alias("product"),
        F.coalesce(F.col("quantity") <= 0, F.lit(False)).alias("quantity_bad"),
        F.coalesce(F.col("unit_price") <= 0, F.lit(False)).alias("price"),
        F.coalesce(~F.col("discount_pct").between(0, 100), F.lit(False)).alias("discount"),
        (F.col("order_id").isNotNull() & ~F.col("_order_in_state")
         & ~F.coalesce(F.col("_order_in_batch"), F.lit(False))).alias("foreign_order"),
        F.col("_known_product").alias("known_product"))


def _static_counts(positions: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    per_order = orders.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_if("order_not_null").alias("order_not_null"), F.count_if("customer").alias("customer"),
        F.count_if("status_bad").alias("status"), F.count_if("total").alias("total"),
        F.count_if("order_key_static").alias("order_key_static"))
    per_line = lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.count_if("line_not_null").alias("line_not_null"), F.count_if("line_key_static").alias("line_key_static"),
        F.count_if("product").alias("product"), F.count_if("quantity_bad").alias("quantity"),
        F.count_if("price").alias("price"), F.count_if("discount").alias("discount"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    counted = positions.join(per_order, "batch_id", "left").join(per_line, "batch_id", "left")
    return counted.na.fill(0, [c for c in counted.columns if c not in ("batch_id", "pos")])


# ---------------------------------------------------------------- couplings between batches

def _coupling_events(run: _Run, orders: DataFrame, lines: DataFrame, state: ShopState):
    """The keys through which one batch can affect a later one, one row per
    (key, batch).  Only keys seen in two batches (or a line's order added by
    another batch) can couple batches, so all other keys are left out."""
    provided = orders.where(F.col("order_id").isNotNull()).select("order_id", "batch_id", "pos").distinct()
    asked = lines.where("foreign_order").select("order_id", "batch_id", "pos").distinct()
    shared = (provided.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("order_id")
              .unionByName(asked.select("order_id")).distinct())
    order_events = (provided.withColumn("provides", F.lit(True)).withColumn("asks", F.lit(False))
                    .unionByName(asked.withColumn("provides", F.lit(False)).withColumn("asks", F.lit(True)))
                    .join(shared, "order_id", "left_semi")
                    .groupBy("order_id", "batch_id", "pos")
                    .agg(F.max("provides").alias("provides"), F.max("asks").alias("asks")))
    order_events = run.save(order_events, "order-events")

    items = lines.where(F.col("item_id").isNotNull()).select("item_id", "batch_id", "pos").distinct()
    shared_items = items.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("item_id")
    item_events = run.save(items.join(shared_items, "item_id", "left_semi"), "item-events")

    stock = state.products.select("product_id", F.col("stock_qty").cast("bigint").alias("stock"))
    demand = (lines.where(F.col("known_product") & F.col("quantity").isNotNull())
              .groupBy("product_id", "batch_id", "pos").agg(F.sum("quantity").cast("bigint").alias("q"))
              .join(stock, "product_id"))
    return order_events, item_events, run.save(demand, "demand")


def _still_open(run: _Run, status: DataFrame, events: tuple, rounds: int) -> tuple:
    """The events that the next round needs, written out: those on keys that an undecided
    batch touches, without the events of refused batches, which change nothing."""
    live = status.where("s IS NULL OR s = 1").select("batch_id", F.col("s").isNull().alias("_open"))
    kept = []
    for rows, key, name in zip(events, ("order_id", "item_id", "product_id"), ("order-events", "item-events", "demand")):
        alive = rows.join(live, "batch_id")
        touched = alive.where("_open").select(key).distinct()
        kept.append(run.save(alive.drop("_open").join(touched, key, "left_semi"), f"{name}-{rounds}"))
    return tuple(kept)


def _flags(status: DataFrame) -> DataFrame:
    s = F.col("s")
    return status.select("batch_id", (s == 1).alias("a"), F.coalesce(s == 1, F.lit(True)).alias("m"))


def _one(cond) -> F.Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _bounds(run: _Run, status: DataFrame, order_events: DataFrame, item_events: DataFrame,
            demand: DataFrame) -> DataFrame:
    """Per undecided batch: bad (fails even in its most favourable state) and ok
    (passes even in its least favourable state)."""
    flags = _flags(status)
    undecided = status.where(F.col("s").isNull()).select("batch_id")
    parts = []

    if run.has_order_events:
        oe = run.running(order_events.join(flags, "batch_id"), "order_id",
                         {"pa": _one(F.col("provides") & F.col("a")), "pm": _one(F.col("provides") & F.col("m"))})
        parts.append(oe.select(
            "batch_id",
            ((F.col("provides") & (F.col("pa_before") > 0)) | (F.col("asks") & (F.col("pm_before") == 0))).alias("bad"),
            ((F.col("provides") & (F.col("pm_before") > 0)) | (F.col("asks") & (F.col("pa_before") == 0))).alias("unsure")))
    if run.has_item_events:
        ie = run.running(item_events.join(flags, "batch_id"), "item_id",
                         {"pa": _one(F.col("a")), "pm": _one(F.col("m"))})
        parts.append(ie.select("batch_id", (F.col("pa_before") > 0).alias("bad"),
                               (F.col("pm_before") > 0).alias("unsure")))

    d = demand.join(flags, "batch_id")
    # Stock can only run out where the demand of every batch that may still apply exceeds it.
    contested = (d.groupBy("product_id").agg(F.sum(F.when(F.col("m"), F.col("q")).otherwise(0)).alias("_tm"),
                                             F.first("stock").alias("_stock"))
                 .where(F.col("_tm") > F.col("_stock")).select("product_id"))
    dc = d.join(contested, "product_id", "left_semi")
    dc = run.running(dc, "product_id", {"qa": F.when(F.col("a"), F.col("q")).otherwise(0),
                                        "qm": F.when(F.col("m"), F.col("q")).otherwise(0)})
    parts.append(dc.select("batch_id", (F.col("stock") - F.col("qa_before") - F.col("q") < 0).alias("bad"),
                           (F.col("stock") - F.col("qm_before") - F.col("q") < 0).alias("unsure")))

    per_batch = (reduce(lambda a, b: a.unionByName(b), parts).join(undecided, "batch_id", "left_semi")
                 .groupBy("batch_id").agg(F.max("bad").alias("bad"), F.max("unsure").alias("unsure")))
    return (undecided.join(per_batch, "batch_id", "left")
            .select("batch_id", F.coalesce("bad", F.lit(False)).alias("bad"),
                    (~F.coalesce("bad", F.lit(False)) & ~F.coalesce("unsure", F.lit(False))).alias("ok")))


# ---------------------------------------------------------------- exact violations

def _shortfalls(run: _Run, status: DataFrame, demand: DataFrame) -> DataFrame:
    """Products of which a batch asked for more than the batches applied before it had left."""
    d = run.running(demand.join(_flags(status), "batch_id"), "product_id", {"qa": F.when(F.col("a"), F.col("q")).otherwise(0)})
    return d.select("batch_id", "product_id", F.col("q").cast("bigint").alias("batch_quantity"),
                    (F.col("stock") - F.col("qa_before")).cast("bigint").alias("stock_left")).where("batch_quantity > stock_left")


def _exact_violations(run: _Run, status: DataFrame, static: DataFrame, orders: DataFrame, lines: DataFrame,
                      order_events: DataFrame, item_events: DataFrame, shortfalls: DataFrame) -> DataFrame:
    """Rule violations of every refused batch against the state at its turn."""
    flags = _flags(status)
    oe = run.running(order_events.join(flags, "batch_id"), "order_id", {"pa": _one(F.col("provides") & F.col("a"))})
    taken = oe.where(F.col("provides") & (F.col("pa_before") > 0)).select("batch_id", "order_id",
                                                                          F.lit(True).alias("_taken"))
    unmet = oe.where(F.col("asks") & (F.col("pa_before") == 0)).select("batch_id", "order_id",
                                                                       F.lit(True).alias("_unmet"))
    ie = run.running(item_events.join(flags, "batch_id"), "item_id", {"pa": _one(F.col("a"))})
    item_taken = ie.where(F.col("pa_before") > 0).select("batch_id", "item_id", F.lit(True).alias("_item_taken"))

    order_key = (orders.join(taken, ["batch_id", "order_id"], "left")
                 .groupBy("batch_id").agg(F.count_if(F.col("order_key_static") | F.coalesce("_taken", F.lit(False)))
                                          .alias("order_key")))
    line_dyn = (lines.join(unmet, ["batch_id", "order_id"], "left").join(item_taken, ["batch_id", "item_id"], "left")
                .groupBy("batch_id").agg(
                    F.count_if(F.col("line_key_static") | F.coalesce("_item_taken", F.lit(False))).alias("line_key"),
                    F.count_if(F.col("foreign_order") & F.coalesce("_unmet", F.lit(False))).alias("line_order")))
    stock = shortfalls.groupBy("batch_id").agg(F.count(F.lit(1)).alias("stock"))

    refused = status.where("s = 0").select("batch_id")
    counts = (refused.join(static, "batch_id").join(order_key, "batch_id", "left").join(line_dyn, "batch_id", "left")
              .join(stock, "batch_id", "left"))
    counts = counts.na.fill(0, ["order_key", "line_key", "line_order", "stock"])
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("rows")) for r in ALL_RULES])
    return (counts.select("batch_id", F.inline(rules)).where(F.col("rows") > 0))


# ---------------------------------------------------------------- outputs

def _outputs(status: DataFrame, applied: DataFrame, orders: DataFrame, lines: DataFrame,
             state: ShopState, violations: DataFrame, rounds: int, shortfalls: DataFrame) -> BatchRun:
    static = status.select("batch_id", (F.col("s") == 1).alias("applied"))
    per_order = orders.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_o"))
    per_line = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_l"),
                                             F.coalesce(F.sum("quantity"), F.lit(0)).alias("_u"))
    joined = static.join(per_order, "batch_id", "left").join(per_line, "batch_id", "left")
    kept = F.col("applied")
    decisions = joined.select(
        "batch_id", "applied",
        F.when(kept, F.coalesce("_o", F.lit(0))).otherwise(0).cast("bigint").alias("orders_added"),
        F.when(kept, F.coalesce("_l", F.lit(0))).otherwise(0).cast("bigint").alias("lines_added"),
        F.when(kept, F.coalesce("_u", F.lit(0))).otherwise(0).cast("bigint").alias("units_taken"))
    new_orders = orders.join(applied, "batch_id", "left_semi").select(*PURCHASES.column_names)
    new_lines = lines.join(applied, "batch_id", "left_semi").select(*PURCHASE_LINES.column_names)
    products = subtract_by_key(state.products, new_lines, "product_id", "stock_qty", "quantity")
    return BatchRun(decisions=decisions, violations=violations,
                    purchases=state.purchases.unionByName(new_orders),
                    purchase_lines=state.purchase_lines.unionByName(new_lines),
                    products=products, rounds=rounds, shortfalls=shortfalls)
