"""Polygon expressions over ``array<array<array<struct<x,y>>>>`` columns.

A polygon column holds parts, each part holds rings (ring 0 is the shell,
the others are holes) and each ring holds vertices.  Rings may be left open:
every formula closes them implicitly, and a repeated vertex adds nothing.
The expressions are Spark SQL higher-order functions evaluated per row on
the executors; no geometry library and no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POINT_TYPE = "struct<x:double,y:double>"
POLY_TYPE = "array<array<array<struct<x:double,y:double>>>>"


def _ring_segments_sql(r: str) -> str:
    """Closed-ring segments of ring expression ``r`` as array<struct<x1,y1,x2,y2>>."""
    return (
        f"IF(size({r}) <= 0, array(), transform(sequence(0, size({r}) - 1), i -> "
        f"named_struct('x1', {r}[i].x, 'y1', {r}[i].y, "
        f"'x2', {r}[(i + 1) % size({r})].x, 'y2', {r}[(i + 1) % size({r})].y)))"
    )


def _ring_cross_sum_sql(r: str) -> str:
    """Twice the signed shoelace area of ring ``r``."""
    segs = _ring_segments_sql(r)
    return f"aggregate({segs}, 0D, (acc, s) -> acc + s.x1 * s.y2 - s.x2 * s.y1)"


def signed_area_sql(r: str) -> str:
    """Area of ring ``r``; negative where it runs clockwise."""
    return f"{_ring_cross_sum_sql(r)} / 2"


def _ring_moment_sql(r: str, axis: str) -> str:
    """Six times the signed first moment of ring ``r`` along ``axis``."""
    segs = _ring_segments_sql(r)
    a1, a2 = f"s.{axis}1", f"s.{axis}2"
    return (f"aggregate({segs}, 0D, (acc, s) -> acc + ({a1} + {a2}) * "
            f"(s.x1 * s.y2 - s.x2 * s.y1))")


def part_segments(part: str) -> str:
    """All ring segments of one part, shell and holes together."""
    return f"flatten(transform({part}, r -> {_ring_segments_sql('r')}))"


def polygon_area(geom: str = "geom") -> Column:
    """Area: per part |shell| minus |holes| (absolute signed shoelace per ring)."""
    ring_area = f"abs({_ring_cross_sum_sql('r')}) / 2"
    part_area = (f"aggregate(transform(p, (r, j) -> IF(j = 0, 1D, -1D) * {ring_area}), 0D, "
                 f"(a, v) -> a + v)")
    return F.expr(f"IF({geom} IS NULL, NULL, aggregate(transform({geom}, p -> {part_area}), 0D, "
                  f"(a, v) -> a + v))")


def polygon_centroid(geom: str = "geom") -> Column:
    """Area-weighted centroid struct<x,y> of the region (shells minus holes)."""
    def weighted(expr_of_r: str) -> str:
        signed = f"IF(({_ring_cross_sum_sql('r')}) < 0, -1D, 1D)"
        per_part = (f"aggregate(transform(p, (r, j) -> IF(j = 0, 1D, -1D) * {signed} * ({expr_of_r})), "
                    f"0D, (a, v) -> a + v)")
        return f"aggregate(transform({geom}, p -> {per_part}), 0D, (a, v) -> a + v)"

    area2 = weighted(_ring_cross_sum_sql("r"))
    mx = weighted(_ring_moment_sql("r", "x"))
    my = weighted(_ring_moment_sql("r", "y"))
    return F.expr(
        f"IF({geom} IS NULL OR ({area2}) = 0, NULL, "
        f"named_struct('x', ({mx}) / (3 * ({area2})), 'y', ({my}) / (3 * ({area2}))))"
    )


def polygon_bbox(geom: str = "geom") -> Column:
    """struct<minx,miny,maxx,maxy> over every vertex; null for null geometry."""
    pts = f"flatten(flatten({geom}))"
    return F.expr(
        f"IF({geom} IS NULL OR size({pts}) = 0, NULL, named_struct("
        f"'minx', array_min(transform({pts}, q -> q.x)), 'miny', array_min(transform({pts}, q -> q.y)), "
        f"'maxx', array_max(transform({pts}, q -> q.x)), 'maxy', array_max(transform({pts}, q -> q.y))))"
    )


def strictly_inside_segments(segs: str, px: str, py: str) -> str:
    """SQL: point (px, py) strictly inside the region bounded by ``segs``.

    Even-odd ray crossing over shell and holes, and not on any segment.
    """
    crossings = (
        f"aggregate({segs}, 0, (acc, s) -> acc + IF(((s.y1 > {py}) <> (s.y2 > {py})) AND "
        f"({px} < try_divide((s.x2 - s.x1) * ({py} - s.y1), s.y2 - s.y1) + s.x1), 1, 0))"
    )
    on_edge = (
        f"exists({segs}, s -> ((s.x2 - s.x1) * ({py} - s.y1) - (s.y2 - s.y1) * ({px} - s.x1)) = 0 "
        f"AND {px} BETWEEN least(s.x1, s.x2) AND greatest(s.x1, s.x2) "
        f"AND {py} BETWEEN least(s.y1, s.y2) AND greatest(s.y1, s.y2))"
    )
    return f"(({crossings}) % 2 = 1 AND NOT {on_edge})"


def point_segment_distance(segs: str, px: str, py: str) -> str:
    """SQL: smallest distance from (px, py) to any segment in ``segs``."""
    return (
        f"array_min(transform({segs}, s -> sqrt(power({px} - (s.x1 + (s.x2 - s.x1) * "
        f"{_clamp_t('s', px, py)}), 2) + power({py} - (s.y1 + (s.y2 - s.y1) * {_clamp_t('s', px, py)}), 2))))"
    )


def _clamp_t(s: str, px: str, py: str) -> str:
    num = f"(({px} - {s}.x1) * ({s}.x2 - {s}.x1) + ({py} - {s}.y1) * ({s}.y2 - {s}.y1))"
    den = f"(power({s}.x2 - {s}.x1, 2) + power({s}.y2 - {s}.y1, 2))"
    return f"IF({den} = 0, 0D, greatest(0D, least(1D, try_divide({num}, {den}))))"


def interior_point(geom: str = "geom") -> Column:
    """A point strictly inside the polygon.

    On the largest part, a horizontal line between the two middle distinct
    vertex heights meets the rings at no vertex; the midpoint of the widest
    inside span of that line is inside the region.
    """
    part_area = (f"aggregate(transform(p, (r, j) -> IF(j = 0, 1D, -1D) * abs({_ring_cross_sum_sql('r')})), "
                 f"0D, (a, v) -> a + v)")
    best = (f"array_max(transform({geom}, p -> named_struct('a', {part_area}, 'p', p))).p")
    ys = f"array_sort(array_distinct(transform(flatten({best}), q -> q.y)))"
    ystar = (f"IF(size({ys}) < 2, NULL, ({ys}[int(size({ys}) / 2) - 1] + {ys}[int(size({ys}) / 2)]) / 2)")
    segs = part_segments(best)
    xs = (f"array_sort(filter(transform({segs}, s -> IF((s.y1 > ys_) <> (s.y2 > ys_), "
          f"s.x1 + try_divide((ys_ - s.y1) * (s.x2 - s.x1), s.y2 - s.y1), NULL)), v -> v IS NOT NULL))")
    spans = (f"transform(sequence(0, int(size(xs_) / 2) - 1), k -> named_struct("
             f"'w', xs_[2 * k + 1] - xs_[2 * k], 'm', (xs_[2 * k] + xs_[2 * k + 1]) / 2))")
    return F.expr(
        f"IF({geom} IS NULL, NULL, aggregate(array({ystar}), CAST(NULL AS {POINT_TYPE}), (acc0, ys_) -> "
        f"aggregate(array({xs}), acc0, (acc1, xs_) -> IF(ys_ IS NULL OR size(xs_) < 2, NULL, "
        f"named_struct('x', array_max({spans}).m, 'y', ys_)))))"
    )


def ring_problems_sql(r: str) -> str:
    """SQL struct of validity problems of one ring: open, repeats, too_few, crossing."""
    n = f"size({r})"
    is_open = f"({n} > 0 AND ({r}[0].x <> {r}[{n} - 1].x OR {r}[0].y <> {r}[{n} - 1].y))"
    repeats = (f"({n} > 1 AND exists(sequence(1, {n} - 1), i -> {r}[i].x = {r}[i - 1].x "
               f"AND {r}[i].y = {r}[i - 1].y))")
    return f"named_struct('open', {is_open}, 'repeats', {repeats})"


def cleaned_ring_sql(r: str) -> str:
    """Ring with consecutive repeats dropped and closed explicitly."""
    dedup = (f"filter({r}, (q, i) -> i = 0 OR q.x <> {r}[i - 1].x OR q.y <> {r}[i - 1].y)")
    return (f"aggregate(array({dedup}), CAST(NULL AS array<{POINT_TYPE}>), (acc, d) -> "
            f"IF(size(d) = 0, d, IF(d[0].x = d[size(d) - 1].x AND d[0].y = d[size(d) - 1].y AND size(d) > 1, "
            f"d, concat(d, array(d[0])))))")


def closed_ring_crossing_sql(r: str) -> str:
    """SQL: a closed, repeat-free ring has two non-adjacent edges that touch or cross."""
    m = f"(size({r}) - 1)"
    flat = (f"transform(sequence(0, {m} - 1), i -> named_struct('i', i, 'ax', {r}[i].x, 'ay', {r}[i].y, "
            f"'bx', {r}[i + 1].x, 'by', {r}[i + 1].y))")
    o1 = "sign((u.bx - u.ax) * (v.ay - u.ay) - (u.by - u.ay) * (v.ax - u.ax))"
    o2 = "sign((u.bx - u.ax) * (v.by - u.ay) - (u.by - u.ay) * (v.bx - u.ax))"
    o3 = "sign((v.bx - v.ax) * (u.ay - v.ay) - (v.by - v.ay) * (u.ax - v.ax))"
    o4 = "sign((v.bx - v.ax) * (u.by - v.ay) - (v.by - v.ay) * (u.bx - v.ax))"
    on1 = ("(v.ax BETWEEN least(u.ax, u.bx) AND greatest(u.ax, u.bx) "
           "AND v.ay BETWEEN least(u.ay, u.by) AND greatest(u.ay, u.by))")
    on2 = ("(v.bx BETWEEN least(u.ax, u.bx) AND greatest(u.ax, u.bx) "
           "AND v.by BETWEEN least(u.ay, u.by) AND greatest(u.ay, u.by))")
    on3 = ("(u.ax BETWEEN least(v.ax, v.bx) AND greatest(v.ax, v.bx) "
           "AND u.ay BETWEEN least(v.ay, v.by) AND greatest(v.ay, v.by))")
    on4 = ("(u.bx BETWEEN least(v.ax, v.bx) AND greatest(v.ax, v.bx) "
           "AND u.by BETWEEN least(v.ay, v.by) AND greatest(v.ay, v.by))")
    hit = (f"(({o1} * {o2} < 0 AND {o3} * {o4} < 0) OR ({o1} = 0 AND {on1}) OR ({o2} = 0 AND {on2}) "
           f"OR ({o3} = 0 AND {on3}) OR ({o4} = 0 AND {on4}))")
    adjacent = f"(abs(u.i - v.i) = 1 OR abs(u.i - v.i) = {m} - 1)"
    return (f"({m} >= 3 AND exists({flat}, u -> exists({flat}, v -> v.i > u.i AND NOT {adjacent} "
            f"AND {hit})))")


def ring_is_valid_sql(r: str) -> str:
    """SQL: ring is closed, has no consecutive repeat, at least 4 vertices and no crossing."""
    p = ring_problems_sql(r)
    return (f"(NOT {p}.open AND NOT {p}.repeats AND size({r}) >= 4 AND NOT {closed_ring_crossing_sql(r)})")


def polygon_is_valid(geom: str = "geom") -> Column:
    """Every ring of every part is valid; null geometry is not valid."""
    return F.expr(f"IF({geom} IS NULL, false, forall(flatten({geom}), r -> {ring_is_valid_sql('r')}))")


def repair_polygon(geom: str = "geom") -> Column:
    """Close open rings and drop consecutive repeated vertices."""
    return F.expr(f"transform({geom}, p -> transform(p, r -> {cleaned_ring_sql('r')}))")


def segment_table_sql(geom: str = "geom") -> str:
    """SQL generator of every closed ring segment: array<struct<part,ring,x1,y1,x2,y2>>."""
    return (f"flatten(transform({geom}, (p, pi) -> flatten(transform(p, (r, ri) -> "
            f"transform({_ring_segments_sql('r')}, s -> named_struct('part', pi, 'ring', ri, "
            f"'x1', s.x1, 'y1', s.y1, 'x2', s.x2, 'y2', s.y2))))))")


def _let(value_sql: str, var: str, body_sql: str) -> str:
    """Bind ``var`` to ``value_sql`` inside ``body_sql`` (a one-element transform)."""
    return f"transform(array({value_sql}), {var} -> {body_sql})[0]"


def _clip_pass_sql(r: str, a: str, b: str, c: str) -> str:
    """One Sutherland–Hodgman pass of ring ``r`` against the half-plane a·x + b·y ≤ c."""
    def inside(p: str) -> str:
        return f"(({a}) * {p}.x + ({b}) * {p}.y <= ({c}))"
    cut = "named_struct('x', e.p.x + (e.c.x - e.p.x) * e.t, 'y', e.p.y + (e.c.y - e.p.y) * e.t)"
    cur, prev = f"{r}[i]", f"{r}[(i + size({r}) - 1) % size({r})]"
    t = (f"try_divide(({c}) - (({a}) * {prev}.x + ({b}) * {prev}.y), "
         f"({a}) * ({cur}.x - {prev}.x) + ({b}) * ({cur}.y - {prev}.y))")
    edge = f"named_struct('c', {cur}, 'p', {prev}, 't', {t})"
    body = (f"CASE WHEN {inside('e.c')} AND {inside('e.p')} THEN array(e.c) "
            f"WHEN {inside('e.c')} THEN array({cut}, e.c) "
            f"WHEN {inside('e.p')} THEN array({cut}) ELSE array() END")
    per_vertex = f"transform(sequence(0, size({r}) - 1), i -> {_let(edge, 'e', body)})"
    return f"IF(size({r}) = 0, {r}, flatten({per_vertex}))"


def clip_ring_sql(r: str, planes: list[tuple[str, str, str]]) -> str:
    """Ring ``r`` clipped to the convex region ∩ (a·x + b·y ≤ c)."""
    cur = r
    for k, (a, b, c) in enumerate(planes):
        var = f"cr{k}_"
        cur = _let(cur, var, _clip_pass_sql(var, a, b, c))
    return cur


def ring_area_abs_sql(r: str) -> str:
    return f"abs({_ring_cross_sum_sql(r)}) / 2"


def clipped_area_sql(geom: str, planes: list[tuple[str, str, str]]) -> str:
    """Area of polygon ``geom`` inside a convex region given by half-planes."""
    ring = _let(clip_ring_sql("r", planes), "cc_", f"abs({_ring_cross_sum_sql('cc_')}) / 2")
    part = f"aggregate(transform(p, (r, j) -> IF(j = 0, 1D, -1D) * {ring}), 0D, (a, v) -> a + v)"
    return f"aggregate(transform({geom}, p -> {part}), 0D, (a, v) -> a + v)"


def box_planes(minx: str, miny: str, maxx: str, maxy: str) -> list[tuple[str, str, str]]:
    return [("-1D", "0D", f"-({minx})"), ("1D", "0D", maxx), ("0D", "-1D", f"-({miny})"), ("0D", "1D", maxy)]


def triangle_planes(t: str) -> list[tuple[str, str, str]]:
    """Half-planes of triangle struct ``t`` (ax, ay, bx, by, cx, cy, s) with orientation s."""
    edges = [("a", "b"), ("b", "c"), ("c", "a")]
    out = []
    for p, q in edges:
        ex, ey = f"({t}.{q}x - {t}.{p}x)", f"({t}.{q}y - {t}.{p}y)"
        out.append((f"{t}.s * {ey}", f"-{t}.s * {ex}", f"{t}.s * ({ey} * {t}.{p}x - {ex} * {t}.{p}y)"))
    return out


def fan_triangles_sql(geom: str) -> str:
    """Signed fan triangles of every ring: the region's indicator is their signed sum.

    array<struct<ax,ay,bx,by,cx,cy,s,w>>: s is the triangle's orientation, w the
    weight (+1 shells, −1 holes, times the ring's orientation sign).
    """
    ring_tris = (
        "IF(size(r) < 3, array(), transform(sequence(1, size(r) - 2), i -> named_struct("
        "'ax', r[0].x, 'ay', r[0].y, 'bx', r[i].x, 'by', r[i].y, 'cx', r[i + 1].x, 'cy', r[i + 1].y, "
        "'s', sign((r[i].x - r[0].x) * (r[i + 1].y - r[0].y) - (r[i].y - r[0].y) * (r[i + 1].x - r[0].x)), "
        f"'w', IF(j = 0, 1D, -1D) * IF(({_ring_cross_sum_sql('r')}) < 0, -1D, 1D))))")
    return f"filter(flatten(flatten(transform({geom}, p -> transform(p, (r, j) -> {ring_tris})))), t -> t.s <> 0)"


def intersection_area_sql(a_geom: str, b_geom: str) -> str:
    """Area of A ∩ B for polygons without self-overlap: B's signed fan, each triangle clips A."""
    tri_area = clipped_area_sql(a_geom, triangle_planes("t"))
    return (f"aggregate(transform({fan_triangles_sql(b_geom)}, t -> t.w * t.s * ({tri_area})), 0D, "
            f"(acc, v) -> acc + v)")
