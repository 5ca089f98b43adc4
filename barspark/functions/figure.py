"""SVG rendering of the four-panel analysis figure for one symbol."""

from collections.abc import Callable, Mapping
from xml.sax.saxutils import escape

import numpy as np

# Sizes in pixels: a panel's plot area, its left margin, and the vertical offset between panels.
_WIDTH, _HEIGHT, _LEFT, _PITCH = 760, 240, 90, 320
_TICKS = 5


class _Panel:
    """A subplot that draws lines, points and filled areas given in data coordinates."""

    def __init__(
        self, title: str, x: np.ndarray, y: np.ndarray, format_x: Callable[[float], str]
    ):
        self._x_range = _padded_range(x)
        self._y_range = _padded_range(y)
        self._parts = [
            _svg_text(_WIDTH / 2, -12, title, 'text-anchor="middle" font-size="15"')
        ]
        self._legend_rows = 0
        for fraction in np.linspace(0, 1, _TICKS):
            x_px = fraction * _WIDTH
            y_px = (1 - fraction) * _HEIGHT
            x_value, y_value = (
                np.interp(fraction, (0, 1), limits)
                for limits in (self._x_range, self._y_range)
            )
            self._parts += [
                f'<path d="M{x_px:.0f} 0V{_HEIGHT}M0 {y_px:.0f}H{_WIDTH}" stroke="#ddd"/>',
                _svg_text(
                    x_px, _HEIGHT + 18, format_x(x_value), 'text-anchor="middle"'
                ),
                _svg_text(-8, y_px + 4, _format_number(y_value), 'text-anchor="end"'),
            ]

    def name_axes(self, x_label: str, y_label: str) -> None:
        self._parts += [
            _svg_text(_WIDTH / 2, _HEIGHT + 38, x_label, 'text-anchor="middle"'),
            _svg_text(
                -_HEIGHT / 2,
                16 - _LEFT,
                y_label,
                'text-anchor="middle" transform="rotate(-90)"',
            ),
        ]

    def line(
        self,
        x: np.ndarray,
        y: np.ndarray,
        label: str,
        colour: str,
        dashed: bool = False,
    ) -> None:
        dashes = "6 4" if dashed else "none"
        style = f'fill="none" stroke="{colour}" stroke-width="1.5" stroke-dasharray="{dashes}"'
        self._legend_rows += 1
        self._parts += [
            f'<path d="{self._path(x, y)}" stroke-linecap="round" {style}/>',
            f'<path d="M{_WIDTH + 14} {self._legend_rows * 18 - 4}h22" {style}/>',
            _svg_text(_WIDTH + 42, self._legend_rows * 18, label),
        ]

    def points(self, x: np.ndarray, y: np.ndarray, colour: str) -> None:
        style = (
            f'stroke="{colour}" stroke-width="7" stroke-linecap="round" opacity="0.55"'
        )
        self._parts.append(f'<path d="{self._path(x, y, joined=False)}" {style}/>')

    def area(
        self, x: np.ndarray, upper: np.ndarray, lower: np.ndarray, colour: str
    ) -> None:
        outline = self._path(np.append(x, x[::-1]), np.append(upper, lower[::-1]))
        self._parts.append(f'<path d="{outline}" fill="{colour}" opacity="0.1"/>')

    def render(self, row: int) -> str:
        return f'<g transform="translate({_LEFT} {80 + row * _PITCH})">{"".join(self._parts)}</g>'

    def _path(self, x: np.ndarray, y: np.ndarray, joined: bool = True) -> str:
        """Build SVG path data with gaps at missing values. Isolated points render as dots."""
        is_finite = np.isfinite(x) & np.isfinite(y)
        is_connected = np.append(False, is_finite[:-1]) & joined
        x_px = np.interp(x, self._x_range, (0, _WIDTH))
        y_px = np.interp(y, self._y_range, (_HEIGHT, 0))
        return "".join(
            f"L{left:.1f} {top:.1f}" if connect else f"M{left:.1f} {top:.1f}h0"
            for left, top, connect in zip(
                x_px[is_finite], y_px[is_finite], is_connected[is_finite]
            )
        )


def render_analysis_figure(symbol: str, series: Mapping[str, np.ndarray]) -> str:
    """Render a symbol's figure as SVG. ``series`` maps column names to arrays sorted by date."""
    actual_colour, model_colour, band_colour, guide_colour = (
        "#0072b2",
        "#d55e00",
        "#009e73",
        "#555",
    )
    day = series["trade_date"].astype(float)
    close = series["close_price"]
    prediction = series["prediction"]
    upper = series["upper_bb"]
    lower = series["lower_bb"]
    error = series["prediction_error"]
    all_closes = np.append(close, prediction)
    diagonal = np.array([np.nanmin(all_closes), np.nanmax(all_closes)])

    fit_panel = _Panel("Actual and predicted close", day, all_closes, _format_date)
    fit_panel.name_axes("Date", "Close")
    fit_panel.line(day, close, "Actual", actual_colour)
    fit_panel.line(day, prediction, "Predicted", model_colour)

    error_panel = _Panel(
        "Error: actual minus predicted", day, np.append(error, 0), _format_date
    )
    error_panel.name_axes("Date", "Error in the close")
    error_panel.line(day, error, "Error", model_colour)
    error_panel.line(day[[0, -1]], np.zeros(2), "No error", guide_colour, dashed=True)

    scatter_panel = _Panel(
        "Predicted against actual close", all_closes, all_closes, _format_number
    )
    scatter_panel.name_axes("Actual close", "Predicted close")
    scatter_panel.points(close, prediction, actual_colour)
    scatter_panel.line(diagonal, diagonal, "No error", guide_colour, dashed=True)

    price_values = np.concatenate([close, upper, lower, series["moving_avg_100"]])
    price_panel = _Panel(
        "Close, moving averages and Bollinger bands", day, price_values, _format_date
    )
    price_panel.name_axes("Date", "Price")
    price_panel.area(day, upper, lower, band_colour)
    price_panel.line(day, close, "Close", actual_colour)
    price_panel.line(day, series["moving_avg_20"], "20-bar average", "#e69f00")
    price_panel.line(day, series["moving_avg_100"], "100-bar average", "#cc79a7")
    price_panel.line(day, upper, "Upper band", band_colour, dashed=True)
    price_panel.line(day, lower, "Lower band", band_colour, dashed=True)

    panels = [
        panel.render(row)
        for row, panel in enumerate(
            (fit_panel, error_panel, scatter_panel, price_panel)
        )
    ]
    heading = _svg_text(
        _LEFT + _WIDTH / 2, 32, symbol, 'text-anchor="middle" font-size="20"'
    )
    return (
        f'<svg xmlns="http://www.w3.org/2000/svg" font-family="sans-serif" font-size="12" '
        f'viewBox="0 0 {_LEFT + _WIDTH + 160} {50 + len(panels) * _PITCH}">'
        f'<rect width="100%" height="100%" fill="white"/>{heading}{"".join(panels)}</svg>'
    )


def _padded_range(values: np.ndarray) -> tuple[float, float]:
    low, high = np.nanmin(values), np.nanmax(values)
    margin = (high - low) * 0.03 or 1.0
    return low - margin, high + margin


def _svg_text(x: float, y: float, content: str, attributes: str = "") -> str:
    return f'<text x="{x:.0f}" y="{y:.0f}" {attributes}>{escape(content)}</text>'


def _format_number(value: float) -> str:
    return f"{value:.5g}"


def _format_date(day: float) -> str:
    return str(np.datetime64(int(np.rint(day)), "D"))
