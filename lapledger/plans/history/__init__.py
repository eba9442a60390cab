"""Jobs for tables that change over time: upserting corrections and tracking change history."""
