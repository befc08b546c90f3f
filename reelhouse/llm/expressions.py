"""Helpers for building complex SQL expressions over arrays."""


def prefix_scan(values: str, combine_template: str) -> str:
    """Compute an inclusive prefix scan over n values in O(log n) passes, doubling the stride each pass."""
    strides = (
        "transform(sequence(0, int(log2(size(items) + 1))), bit -> shiftleft(1, bit))"
    )
    scan_step = f"transform(so_far, (x, i) -> if(i < reach, x, {combine_template.format('x', 'so_far[i - reach]')}))"
    return let(
        f"aggregate({strides}, items, (so_far, reach) -> {scan_step})", items=values
    )


def let(body: str, **bindings: str) -> str:
    """Bind named expressions in ``body`` so each is evaluated once, however many lambdas reference it.

    A binding can reference those listed after it.
    """
    for name, value in bindings.items():
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
