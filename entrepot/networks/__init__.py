"""Trade network metrics per year, chapter or product."""
