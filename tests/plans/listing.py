"""Registry of the library's built-in queries and their reference SQL."""

import inspect

from tallyloom.plans.catalog import queries as catalog
from tallyloom.plans.catalog import sql as catalog_sql
from tallyloom.plans.feedback import queries as feedback
from tallyloom.plans.feedback import sql as feedback_sql
from tallyloom.plans.recipes import (
    cleaning,
    combining,
    expressions,
    selection,
    sorting,
    storage,
    summarising,
)
from tallyloom.plans.recipes import sql as recipes_sql
from tallyloom.plans.reviews import queries as reviews
from tallyloom.plans.reviews import sql as reviews_sql
from tallyloom.plans.roster import queries as roster
from tallyloom.plans.roster import sql as roster_sql

RECIPES = (cleaning, combining, expressions, selection, sorting, storage, summarising)
SQL_MODULES = {
    catalog: catalog_sql,
    feedback: feedback_sql,
    reviews: reviews_sql,
    roster: roster_sql,
}
SQL_MODULES |= dict.fromkeys(RECIPES, recipes_sql)

QUERIES, SQL = {}, {}
for module, sql_module in SQL_MODULES.items():
    for name, function in inspect.getmembers(module, inspect.isfunction):
        takes_folder = function.__annotations__ == {
            "spark": "SparkSession",
            "sf_dir": "str",
            "return": "DataFrame",
        }
        if (
            takes_folder
            and function.__module__ == module.__name__
            and not name.startswith("_")
        ):
            QUERIES[name] = function
            if hasattr(sql_module, name.upper()):
                SQL[name] = getattr(sql_module, name.upper())
