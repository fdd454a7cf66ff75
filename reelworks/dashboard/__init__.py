"""Dashboard data layer: filters, panels and batch evaluation of saved views."""
