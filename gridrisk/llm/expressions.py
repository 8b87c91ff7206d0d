"""Helpers for building SQL expressions over array columns."""


def let(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``value`` to ``name`` in ``body``, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan_sql(array_sql: str, combine_template: str) -> str:
    """Return SQL for an inclusive prefix scan over an array, e.g. running sums for ``"{} + {}"``.

    The offset doubles at each step, which avoids the quadratic cost of appending to an array.
    ``array_sql`` is evaluated twice.
    """
    combine_sql = combine_template.format("item", "so_far[place - shiftleft(1, step)]")
    return f"""aggregate(
        sequence(0, int(log2(greatest(size({array_sql}), 1)))),
        {array_sql},
        (so_far, step) -> transform(
            so_far, (item, place) -> IF(place >= shiftleft(1, step), {combine_sql}, item)))"""
