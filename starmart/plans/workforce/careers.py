"""Year-over-year employee changes. Every function takes the output of `employee_years`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct, when

from starmart.functions.exact import ratio
from starmart.functions.pay import start_year
from starmart.operators.aggregates import (
    EXACT_MEAN,
    densify_matrix,
    group_mean,
    group_sum,
)
from starmart.operators.graph import find_nearest_targets
from starmart.operators.numbering import assign_sequential_ids
from starmart.operators.ranking import descending_rank_order
from starmart.plans.workforce.employees import previous_year, next_year
from starmart.scratch import materialize


def employee_raises(employee_years: DataFrame) -> DataFrame:
    """Compute each employee's base salary change between consecutive years on the same pay basis."""
    with_prior_year = employee_years.withColumn(
        "prior",
        previous_year(
            "base_salary", "cleaned_basis", "cleaned_title", "cleaned_agency"
        ),
    )
    salary = col("base_salary")
    prior_salary = col("prior.base_salary")
    return with_prior_year.where("prior.cleaned_basis = cleaned_basis").select(
        "employee_id",
        "fiscal_year",
        prior_salary.alias("prior_salary"),
        salary,
        when(prior_salary > 0, ratio(salary - prior_salary, prior_salary)).alias(
            "raise_share"
        ),
        expr("prior.cleaned_title IS DISTINCT FROM cleaned_title").alias(
            "title_changed"
        ),
        expr("prior.cleaned_agency IS DISTINCT FROM cleaned_agency").alias(
            "agency_changed"
        ),
    )


def headcount_flows(employee_years: DataFrame) -> DataFrame:
    """Count year-over-year stays, arrivals and departures per agency and year, with the pay impact of each."""
    with_adjacent_years = employee_years.withColumns(
        {
            "prior": previous_year("cleaned_agency", "gross_pay"),
            "next": next_year("cleaned_agency"),
        }
    )
    # Each row emits a stay or arrival event for its own year, and possibly a departure event for the next.
    events = with_adjacent_years.selectExpr(
        "cleaned_agency",
        """inline(array(
               IF(prior IS NOT NULL AND prior.cleaned_agency <=> cleaned_agency,
                  struct(fiscal_year, 'stayed' AS flow, gross_pay - prior.gross_pay AS pay),
                  struct(fiscal_year, 'arrived' AS flow, gross_pay AS pay)),
               IF(next IS NOT NULL AND next.cleaned_agency <=> cleaned_agency,
                  NULL,
                  struct(fiscal_year + 1 AS fiscal_year, 'departed' AS flow, gross_pay AS pay))))""",
    ).where("flow IS NOT NULL")
    pay_columns = {
        "stayed": "stayed_change",
        "arrived": "arrived_pay",
        "departed": "departed_pay",
    }
    flows = group_sum(
        events,
        ["fiscal_year", "cleaned_agency"],
        **{flow: expr(f"IF(flow = '{flow}', 1, 0)") for flow in pay_columns},
        **{
            column: expr(f"IF(flow = '{flow}', pay, 0)")
            for flow, column in pay_columns.items()
        },
    )
    # Require data for both the year and the prior year; otherwise everyone would appear to arrive or depart.
    year_window = Window.partitionBy("fiscal_year")
    is_covered = F.max(expr("stayed + arrived > 0")).over(year_window) & F.max(
        expr("stayed + departed > 0")
    ).over(year_window)
    return (
        flows.withColumn("is_covered", is_covered)
        .where("is_covered")
        .drop("is_covered")
    )


def agency_transfers(employee_years: DataFrame) -> DataFrame:
    """Count transfers between each pair of agencies in consecutive years, with the total change in gross pay."""
    with_prior_year = employee_years.withColumn(
        "prior", previous_year("cleaned_agency", "gross_pay")
    )
    transfers = group_sum(
        with_prior_year.where("prior.cleaned_agency != cleaned_agency"),
        [
            col("prior.cleaned_agency").alias("from_agency"),
            col("cleaned_agency").alias("to_agency"),
        ],
        moves=lit(1),
        gross_change=expr("gross_pay - prior.gross_pay"),
    )
    share = col("moves") / F.sum("moves").over(Window.partitionBy("from_agency"))
    return transfers.select(
        "from_agency",
        "to_agency",
        "moves",
        share.alias("outflow_share"),
        "gross_change",
    )


def position_history(employee_years: DataFrame) -> DataFrame:
    """Group each employee's consecutive years in one agency and title into spells; a missing year ends a spell."""
    job_columns = ("cleaned_agency", "cleaned_title")
    with_start_flag = employee_years.withColumn(
        "starts_spell", ~previous_year(*job_columns).eqNullSafe(struct(*job_columns))
    )
    spell_no = count_if("starts_spell").over(
        Window.partitionBy("employee_id").orderBy("fiscal_year")
    )
    spells = materialize(
        with_start_flag.withColumn("spell_no", spell_no.cast("int"))
        .groupBy("employee_id", "spell_no", *job_columns)
        .agg(
            F.min("fiscal_year").alias("from_year"),
            F.max("fiscal_year").alias("to_year"),
            F.sum("gross_pay").alias("gross_pay"),
        )
    )
    return spells.withColumn(
        "is_current", col("to_year") == spells.agg(F.max("to_year")).scalar()
    )


def cohort_retention(employee_years: DataFrame) -> DataFrame:
    """Compute yearly retention per hire-year cohort, counting employees on the payroll and not marked 'CEASED'."""
    has_start_year_record = F.max(start_year() == col("fiscal_year")).over(
        Window.partitionBy("employee_id")
    )
    with_cohort = employee_years.withColumn(
        "cohort_year", when(has_start_year_record, start_year())
    )
    is_retained = expr("int(cleaned_status IS DISTINCT FROM 'CEASED')")
    # Include employees without a cohort so that their fiscal years still appear in the retention matrix.
    counts = materialize(
        group_sum(
            with_cohort,
            ["cohort_year", "fiscal_year"],
            cohort_size=lit(1),
            retained=is_retained,
        )
    )

    cohort_sizes = counts.where("fiscal_year = cohort_year").select(
        "cohort_year", "cohort_size"
    )
    retention_matrix = densify_matrix(
        counts, ["cohort_year"], "fiscal_year", "retained"
    ).where("fiscal_year >= cohort_year")
    return retention_matrix.join(cohort_sizes, "cohort_year").selectExpr(
        "cohort_year",
        "fiscal_year",
        "cohort_size",
        "retained",
        "retained / cohort_size AS retention",
    )


def career_path_distances(employee_years: DataFrame, one_in: int = 10) -> DataFrame:
    """Find the fewest observed title changes from each title to the top 1/`one_in` of titles by mean salary."""
    transitions = employee_years.withColumn(
        "dst", next_year("cleaned_title")["cleaned_title"]
    ).where("cleaned_title IS NOT NULL")
    transitions = materialize(
        group_sum(
            transitions,
            [col("cleaned_title").alias("src"), "dst"],
            salaries="base_salary",
            rows=lit(1),
        )
    )
    avg_salaries = group_mean(
        transitions, ["src"], "salaries", "avg_salary", rows="rows"
    )
    ranked_titles = assign_sequential_ids(
        avg_salaries, "place", descending_rank_order(EXACT_MEAN, "src")
    ).selectExpr("src AS node", "place")
    target_titles = ranked_titles.where(
        (col("place") - 1) * one_in < ranked_titles.count()
    ).select("node")
    paths = find_nearest_targets(
        transitions.where("src != dst").select("src", "dst"), target_titles
    )
    return ranked_titles.join(paths, "node", "left").selectExpr(
        "node AS cleaned_title", "steps AS fewest_steps", "goal AS nearest_goal"
    )
