"""The public report: shares, rankings and display text computed only from the marts."""
