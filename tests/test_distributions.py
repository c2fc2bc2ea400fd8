"""Tail probabilities against closed forms and published table values."""

import math

from panelspark.functions.distributions import chi2_sf, f_sf, student_t_ppf, student_t_sf, student_t_two_sided


def test_t_tails():
    assert math.isclose(student_t_sf(0.0, 5), 0.5)
    # t with 1 df is Cauchy: P(T > 1) = 1/4.
    assert math.isclose(student_t_sf(1.0, 1), 0.25, rel_tol=1e-12)
    assert math.isclose(student_t_two_sided(2.228138852, 10), 0.05, rel_tol=1e-7)
    assert math.isclose(student_t_ppf(0.975, 10), 2.228138852, rel_tol=1e-8)
    assert math.isclose(student_t_ppf(0.975, 4_691_395), 1.959964, rel_tol=1e-6)


def test_chi2_and_f_tails():
    # chi-square with 2 df: P(X > x) = exp(-x / 2).
    assert math.isclose(chi2_sf(3.0, 2), math.exp(-1.5), rel_tol=1e-12)
    assert math.isclose(chi2_sf(8.93, 4), 0.0628, abs_tol=2e-4)
    assert chi2_sf(-1.0, 3) == 1.0
    # F(1, d) equals the two-sided t tail of sqrt(f).
    assert math.isclose(f_sf(4.0, 1, 20), student_t_two_sided(2.0, 20), rel_tol=1e-10)
    assert math.isclose(f_sf(2.0, 4, 4_000_000), chi2_sf(8.0, 4), rel_tol=1e-4)
