"""Delay reports by airline, airport, route and aircraft."""
