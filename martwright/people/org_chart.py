"""Employee reporting hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.hierarchy import trace_to_root


def build_management_chains(employees: DataFrame, levels: int = 5) -> DataFrame:
    """Build each employee's top-down chain of manager roles, for use in report rollups.

    ``employees`` has ``employee_id``, ``manager_id`` and ``role_name``. Employees whose chain never
    reaches someone without a manager are excluded. ``management_chain`` lists all manager roles,
    at any depth; the top ``levels`` also get a column each for grouping.
    """
    manager_count = F.col("depth") - 1
    manager_roles = F.slice("path", 1, manager_count)
    return trace_to_root(
        employees, "employee_id", "manager_id", F.col("role_name")
    ).select(
        "employee_id",
        F.element_at("path", -1).alias("role_name"),
        manager_count.alias("managers_above"),
        F.try_element_at("path", F.lit(-2)).alias("manager_role"),
        F.array_join(manager_roles, " > ", "").alias("management_chain"),
        *[
            F.get(manager_roles, level).alias(f"parent_role_{level + 1}")
            for level in range(levels)
        ],
    )
