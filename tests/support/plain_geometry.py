"""Reference geometry algorithms, using exact fractions where rounding matters. Shapes are lists of rings of (x, y)."""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np


def rectangle(x_min, y_min, x_max, y_max):
    """Return a clockwise rectangular ring. Reverse it to make a hole."""
    return [
        (x_min, y_min),
        (x_min, y_max),
        (x_max, y_max),
        (x_max, y_min),
        (x_min, y_min),
    ]


def star(x, y, radii):
    """Return a clockwise ring around (x, y) with one vertex per radius."""
    angles = (-2 * math.pi * step / len(radii) for step in range(len(radii)))
    ring = [
        (x + radius * math.cos(angle), y + radius * math.sin(angle))
        for radius, angle in zip(radii, angles)
    ]
    return [*ring, ring[0]]


def as_tuples(rings):
    return [[(vertex["x"], vertex["y"]) for vertex in ring] for ring in rings or []]


def edges(shape):
    return [edge for ring in shape or [] for edge in pairwise(ring)]


def box(shape):
    xs, ys = zip(*(vertex for ring in shape for vertex in ring))
    return min(xs), min(ys), max(xs), max(ys)


def covers(shape, x, y):
    inside = False
    for (x1, y1), (x2, y2) in edges(shape):
        if y1 == y2 == y and min(x1, x2) <= x <= max(x1, x2):
            return True
        if y1 != y2 and min(y1, y2) <= y <= max(y1, y2):
            crossing_x = Fraction(x1) + (Fraction(x2) - Fraction(x1)) * (
                Fraction(y) - Fraction(y1)
            ) / (Fraction(y2) - Fraction(y1))
            if crossing_x == x:
                return True
            inside ^= crossing_x > x and y != min(y1, y2)
    return inside


def area(shape):
    """Return the signed area using the shoelace formula. Clockwise rings are positive."""
    return float(
        sum(
            Fraction(x2) * Fraction(y1) - Fraction(x1) * Fraction(y2)
            for (x1, y1), (x2, y2) in edges(shape)
        )
        / 2
    )


def intersection_area(shape_a, shape_b):
    """Return the intersection area of two shapes by summing vertical slabs.

    Overlap height is linear between consecutive vertices and edge intersections, so the midpoint rule is exact.
    """
    split_xs = {x for shape in (shape_a, shape_b) for ring in shape for x, _ in ring}
    for (ax, ay), (bx, by) in edges(shape_a):
        for (cx, cy), (dx, dy) in edges(shape_b):
            if determinant := (bx - ax) * (dy - cy) - (by - ay) * (dx - cx):
                t = ((cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)) / determinant
                split_xs.add(ax + min(1, max(0, t)) * (bx - ax))
    total = 0.0
    for x_min, x_max in pairwise(sorted(split_xs)):
        intervals_a, intervals_b = (
            _covered_y_intervals(shape, (x_min + x_max) / 2)
            for shape in (shape_a, shape_b)
        )
        total += (x_max - x_min) * sum(
            max(0, min(b, d) - max(a, c))
            for a, b in intervals_a
            for c, d in intervals_b
        )
    return total


def union_area_and_perimeter(shapes):
    """Return the area and perimeter of the union of the shapes.

    Edges are split at every intersection. A segment is on the boundary if exactly one of its sides is covered.
    """
    shapes = [
        [[tuple(map(Fraction, vertex)) for vertex in ring] for ring in shape]
        for shape in shapes
        if shape
    ]
    shape_edges = [
        (i, edge)
        for i, shape in enumerate(shapes)
        for edge in edges(shape)
        if edge[0] != edge[1]
    ]
    bboxes = np.array([box([edge]) for _, edge in shape_edges], float)

    def find_candidate_edges(x_min, y_min, x_max, y_max):
        overlaps = (
            (bboxes[:, 0] <= x_max)
            & (bboxes[:, 1] <= y_max)
            & (bboxes[:, 2] >= x_min)
            & (bboxes[:, 3] >= y_min)
        )
        return [shape_edges[index] for index in np.flatnonzero(overlaps)]

    def is_covered(x, y):
        covering_ids = set()
        for shape_id, edge in find_candidate_edges(
            float(x), float(y), math.inf, float(y)
        ):
            covering_ids ^= {shape_id} if covers([edge], x, y) else set()
        return bool(covering_ids)

    boundary, epsilon = set(), Fraction(1, 10**60)
    for (ax, ay), (bx, by) in {tuple(sorted(edge)) for _, edge in shape_edges}:
        ux, uy, splits = bx - ax, by - ay, {Fraction(0), Fraction(1)}
        for _, ((cx, cy), (dx, dy)) in find_candidate_edges(
            *map(float, box([[(ax, ay), (bx, by)]]))
        ):
            if determinant := ux * (dy - cy) - uy * (dx - cx):
                if 0 <= ((cx - ax) * uy - (cy - ay) * ux) / determinant <= 1:
                    splits.add(
                        ((cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)) / determinant
                    )
            elif (cx - ax) * uy == (cy - ay) * ux:
                splits |= {
                    ((x - ax) * ux + (y - ay) * uy) / (ux * ux + uy * uy)
                    for x, y in ((cx, cy), (dx, dy))
                }
        for start, end in pairwise(
            (ax + t * ux, ay + t * uy) for t in sorted(splits) if 0 <= t <= 1
        ):
            x, y = (start[0] + end[0]) / 2, (start[1] + end[1]) / 2
            left_covered, right_covered = (
                is_covered(x - step * uy, y + step * ux) for step in (epsilon, -epsilon)
            )
            if left_covered != right_covered:
                boundary.add((start, end) if right_covered else (end, start))
    return area(boundary), sum(
        math.hypot(x2 - x1, y2 - y1) for (x1, y1), (x2, y2) in boundary
    )


def convex_hull(points):
    """Return the convex hull as a closed ring, using Andrew's monotone chain algorithm."""
    sorted_points, ring = sorted(set(points)), []
    for sweep in (sorted_points, sorted_points[::-1]):
        chain = []
        for point in sweep:
            while (
                len(chain) > 1 and area([[chain[-2], chain[-1], point, chain[-2]]]) <= 0
            ):
                chain.pop()
            chain.append(point)
        ring += chain
    return ring


def haversine_metres(a, b):
    (x1, y1), (x2, y2) = (map(math.radians, point) for point in (a, b))
    haversine = (
        math.sin((y2 - y1) / 2) ** 2
        + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(haversine)))


def find_components(edge_list):
    """Map each node in the edge list to the smallest node in its connected component."""
    components = {}
    for a, b in edge_list:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def _covered_y_intervals(shape, x):
    crossing_ys = sorted(
        y1 + (y2 - y1) * (x - x1) / (x2 - x1)
        for (x1, y1), (x2, y2) in edges(shape)
        if (x1 < x) != (x2 < x)
    )
    return list(zip(crossing_ys[::2], crossing_ys[1::2]))
