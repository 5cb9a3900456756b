"""Model comparison and selection from moments: every candidate model is a
sub-matrix of one moments aggregation, so the number of Spark scans does not
grow with the number of candidate models.

Terms map a name to one or more design columns (a nominal factor is one term
with several indicator columns).
"""

from __future__ import annotations

import itertools
import math

import numpy as np

from ..functions import distributions as D
from .moments import Moments
from .regression import OLSFit, fit_from_moments


def merge_moments(parts: list[Moments]) -> Moments:
    """Pool moments of disjoint row sets (parallel-axis update)."""
    n = sum(p.n for p in parts)
    mean = sum(p.n * p.mean for p in parts) / n
    scatter = sum(p.n * (p.cov + np.outer(p.mean - mean, p.mean - mean)) for p in parts)
    return Moments(n, list(parts[0].names), mean, scatter / n)


def _columns(terms: dict[str, list[str]], chosen) -> list[str]:
    cols: list[str] = []
    for t in chosen:
        cols += terms[t]
    return cols


def fit_terms(m: Moments, y: str, terms: dict[str, list[str]], chosen, intercept: bool = True) -> OLSFit:
    return fit_from_moments(m, y, _columns(terms, chosen), intercept)


def coefficient_test(fit: OLSFit, term: str, value: float) -> dict:
    """t test of one coefficient against `value` (two-sided)."""
    names, c = fit.coef_cov()
    i = names.index(term)
    se = math.sqrt(c[i, i] * fit.sigma2)
    b = fit.coef[term]
    t = (b - value) / se
    return dict(slope=b, se=se, value=float(value), t=t, df=int(fit.df_resid),
                p_value=float(D.t_two_sided_p(t, fit.df_resid)))


def variance_inflation(m: Moments, xs: list[str]) -> list[dict]:
    """Centred VIF 1/(1 - R_j^2) (with intercept) and uncentred 1/(1 - U_j^2) (without)."""
    out = []
    for j in xs:
        others = [x for x in xs if x != j]
        c = fit_from_moments(m, j, others, intercept=True)
        u = fit_from_moments(m, j, others, intercept=False)
        rc, ru = c.r2, u.r2
        out.append(dict(predictor=j,
                        vif_centred=(1.0 / (1.0 - rc)) if rc == rc and rc < 1 else None,
                        vif_uncentred=(1.0 / (1.0 - ru)) if ru == ru and ru < 1 else None))
    return out


def sequential_cv_forward(folds: dict, y: str, candidates: list[str], keep: int) -> list[tuple[str, float]]:
    """Greedy forward selection by mean held-out explained variance over folds.

    Each fold's model is fitted on the pooled moments of the other folds and
    scored on the fold's own moments: Var(y - yhat) = v' Cov_f v with
    v = (1, -b) over [y, x], population variances.
    """
    parts = list(folds.values())
    total = merge_moments(parts)
    held = [(f, total.minus_rows(f)) for f in parts]

    def score(chosen: list[str]) -> float:
        vals = []
        for fold, train in held:
            fit = fit_from_moments(train, y, chosen)
            cols = [y] + fit.kept
            v = np.array([1.0] + [-fit.coef[t] for t in fit.kept])
            idx = fold.index(cols)
            cov = fold.cov[np.ix_(idx, idx)]
            var_r = float(v @ cov @ v)
            var_y = float(fold.cov[fold.index([y])[0], fold.index([y])[0]])
            vals.append(1.0 - var_r / var_y if var_y > 0 else (0.0 if var_r == 0 else -math.inf))
        return float(np.mean(vals))

    chosen: list[str] = []
    steps = []
    for _ in range(keep):
        best, best_s = None, -math.inf
        for c in candidates:
            if c in chosen:
                continue
            s = score(chosen + [c])
            if s > best_s:
                best, best_s = c, s
        chosen.append(best)
        steps.append((best, best_s))
    return steps


def best_subsets(m: Moments, y: str, terms: dict[str, list[str]]) -> list[dict]:
    """Best adjusted R^2 per subset size over every non-empty subset (full model included).

    Ties go to the subset whose term positions come first lexicographically.
    """
    names = list(terms)
    out = []
    for k in range(1, len(names) + 1):
        best = None
        for combo in itertools.combinations(range(len(names)), k):
            fit = fit_terms(m, y, terms, [names[i] for i in combo])
            if best is None or fit.adj_r2 > best[1]:
                best = (combo, fit.adj_r2, fit)
        out.append(dict(size=k, terms=[names[i] for i in best[0]], adj_r2=best[1], fit=best[2]))
    return out


def forward_by_adj_r2(m: Moments, y: str, terms: dict[str, list[str]]) -> tuple[list[str], float]:
    names = list(terms)
    chosen: list[str] = []
    current = -math.inf
    while len(chosen) < len(names):
        best, best_v = None, -math.inf
        for t in names:
            if t in chosen:
                continue
            v = fit_terms(m, y, terms, [x for x in names if x in chosen or x == t]).adj_r2
            if v > best_v:
                best, best_v = t, v
        if best is None or not best_v > current:
            break
        chosen.append(best)
        current = best_v
    return [t for t in names if t in chosen], current


def backward_by_adj_r2(m: Moments, y: str, terms: dict[str, list[str]]) -> tuple[list[str], float]:
    names = list(terms)
    current = list(names)
    path = [(list(current), fit_terms(m, y, terms, current).adj_r2)]
    while len(current) > 1:
        best, best_v = None, -math.inf
        for t in current:
            v = fit_terms(m, y, terms, [x for x in current if x != t]).adj_r2
            if v > best_v:
                best, best_v = t, v
        current = [x for x in current if x != best]
        path.append((list(current), best_v))
    chosen, value = path[0]
    for model, v in path[1:]:
        if v > value:
            chosen, value = model, v
    return chosen, value


def stepwise_aic(m: Moments, y: str, terms: dict[str, list[str]], start=None) -> tuple[list[str], OLSFit]:
    """Both-direction stepwise search minimising n ln(RSS/n) + 2p.

    At every step all single removals and additions are scored; the best move
    is made only if it strictly lowers the criterion; ties go to removals
    before additions, then to earlier terms.
    """
    names = list(terms)
    current = list(names if start is None else start)
    fit = fit_terms(m, y, terms, current)
    value = fit.step_aic()
    while True:
        moves = []
        for t in names:
            if t in current:
                cand = [x for x in names if x in current and x != t]
                moves.append((0, names.index(t), cand))
        for t in names:
            if t not in current:
                cand = [x for x in names if x in current or x == t]
                moves.append((1, names.index(t), cand))
        best = None
        for kind, pos, cand in moves:
            f = fit_terms(m, y, terms, cand)
            v = f.step_aic()
            if best is None or v < best[0]:
                best = (v, cand, f)
        if best is None or not best[0] < value:
            return current, fit
        value, current, fit = best[0], best[1], best[2]


def sequential_anova(m: Moments, y: str, terms: dict[str, list[str]]) -> list[dict]:
    """Type I table: RSS drop as terms enter in order; df by rank; residual row."""
    names = list(terms)
    rows = []
    prev = fit_terms(m, y, terms, [])
    entered: list[str] = []
    for t in names:
        entered.append(t)
        cur = fit_terms(m, y, terms, entered)
        rows.append(dict(term=t, df=cur.p - prev.p, ss=prev.rss - cur.rss))
        prev = cur
    res_ms = prev.rss / prev.df_resid
    out = []
    for r in rows:
        ms = r["ss"] / r["df"] if r["df"] > 0 else None
        f = ms / res_ms if ms is not None else None
        out.append(dict(term=r["term"], df=int(r["df"]), ss=float(r["ss"]), ms=ms, f=f,
                        p_value=float(D.f_sf(f, r["df"], prev.df_resid)) if f is not None else None))
    out.append(dict(term="Residual", df=int(prev.df_resid), ss=float(prev.rss), ms=res_ms, f=None, p_value=None))
    return out


def nested_anova(reduced: OLSFit, full: OLSFit) -> list[dict]:
    """Partial F test of a reduced model against a full model on the same rows."""
    df_diff = reduced.df_resid - full.df_resid
    ss = reduced.rss - full.rss
    f = (ss / df_diff) / (full.rss / full.df_resid) if df_diff > 0 else None
    return [
        dict(model="reduced", df_resid=int(reduced.df_resid), rss=float(reduced.rss), df_diff=None,
             ss_diff=None, f=None, p_value=None),
        dict(model="full", df_resid=int(full.df_resid), rss=float(full.rss), df_diff=int(df_diff),
             ss_diff=float(ss), f=f,
             p_value=float(D.f_sf(f, df_diff, full.df_resid)) if f is not None else None),
    ]


def linear_hypothesis(fit: OLSFit, rows: list[dict[str, float]], d: list[float] | None = None) -> dict:
    """F = (Db - d)'[D C D']^-1 (Db - d) / (q sigma^2) for hypotheses given as coefficient maps."""
    names, c = fit.coef_cov()
    b = np.array([fit.coef[nm] for nm in names])
    dmat = np.array([[r.get(nm, 0.0) for nm in names] for r in rows])
    dvec = np.zeros(len(rows)) if d is None else np.array(d, dtype=float)
    diff = dmat @ b - dvec
    q = len(rows)
    f = float(diff @ np.linalg.solve(dmat @ c @ dmat.T, diff) / (q * fit.sigma2))
    return dict(f=f, df1=q, df2=int(fit.df_resid), p_value=float(D.f_sf(f, q, fit.df_resid)))
