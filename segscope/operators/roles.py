"""Which columns of a table play which part in an analysis.

The coverage and segment analyses work on any table that measures entities of some group
period by period. ``INTERESTS`` names the columns of the interest measures, which is the
default; a table of another business passes its own ``Roles``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Roles:
    """Column names of a fact table, and of the dimension that names its entities.

    ``client`` is the group that each report is made for. ``interest`` is the entity measured
    in it and ``month`` the period; ``value``, ``ranking`` and ``percentile`` are measures, of
    which an analysis needs only those it reads. In the dimension, ``key`` matches ``interest``
    and ``name`` is shown; ``version`` orders several rows of one key, and is None where keys
    are unique.
    """

    client: str = "client_id"
    interest: str = "interest_id"
    month: str = "month_year"
    value: str = "composition"
    ranking: str = "ranking"
    percentile: str = "percentile_ranking"
    key: str = "id"
    name: str = "interest_name"
    version: str | None = "last_modified"

    @property
    def series(self) -> list[str]:
        """The columns that tell one entity's series of months from another's."""
        return [self.client, self.interest]


INTERESTS = Roles()
