"""PySpark jobs that load, query and analyze a question-and-answer forum."""

from forumlake.schema import (
    FOLLOWS,
    LIKES,
    QUESTIONS,
    REPLIES,
    TABLES,
    USERS,
    Field,
    Table,
)
from forumlake.session import build_session
from forumlake.sources.forum import Forum
from forumlake.sources.store import Store

__all__ = [
    "FOLLOWS",
    "LIKES",
    "QUESTIONS",
    "REPLIES",
    "TABLES",
    "USERS",
    "Field",
    "Forum",
    "Store",
    "Table",
    "build_session",
]
