SELECT vehicle_id, build_year FROM fleet_vehicle WHERE make = 'Toyota' AND build_year < 2006
